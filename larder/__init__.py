"""Larder: quality-gated publication and analytics of grocery order data, on Spark."""

__version__ = "0.1.0"
