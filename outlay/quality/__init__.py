"""Data-quality checks and reporting."""
