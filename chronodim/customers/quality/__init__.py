"""Data quality checks for sources, dimensions and loads."""
