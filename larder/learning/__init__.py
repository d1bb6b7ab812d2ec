"""Machine learning models trained on the published data."""
