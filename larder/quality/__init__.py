"""Data quality standards for a delivery, and reports for diagnosing failures."""
