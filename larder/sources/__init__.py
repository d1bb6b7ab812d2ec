"""I/O for CSV drops, Parquet deliveries, versioned tables and scratch storage."""
