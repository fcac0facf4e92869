"""Data quality checks for the staged ad feeds and the mart."""
