"""Data quality checks, metrics and cleaning for orders."""
