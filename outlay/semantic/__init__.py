"""Semantic layer: shared metric definitions and the dashboard queries built on them."""
