"""Demand consolidation analysis: candidate categories, agreements, items and the supplier base."""
