"""Incremental maintenance of stored tables from the invoice change feed."""
