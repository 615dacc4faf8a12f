"""The star schema and the spend reports built on it."""
