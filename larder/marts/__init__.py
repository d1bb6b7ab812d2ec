"""The Gold model: a product dimension, two fact tables, a user aggregate and their checks."""
