"""Declared schemas, readers and stored tables."""
