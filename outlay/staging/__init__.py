"""Parse raw text into typed, deduplicated rows with data quality flags."""
