"""Forecasts and predictions fitted with Spark aggregations."""
