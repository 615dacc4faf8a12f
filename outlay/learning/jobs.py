"""Forecasting and prediction jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.learning import anomalies, categories, forecast
from outlay.plans.warehouse import Workspace
from outlay.sourcing.items import invoice_items


def area_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's adjusted spend for six months, with a 95% prediction interval."""
    tables = Workspace(spark, data_dir)
    return forecast.forecast_area_spend(tables["fact_invoices"])


def area_spend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last six months of data, with a simple average as baseline."""
    tables = Workspace(spark, data_dir)
    return forecast.backtest_area_spend(tables["fact_invoices"])


def supplier_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each billing supplier's category to fill missing labels and find incorrect ones."""
    tables = Workspace(spark, data_dir)
    items_df = invoice_items(tables["stage_invoices"])
    return categories.predict_supplier_categories(items_df, tables["dim_suppliers"])


def invoice_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoice against the expected amount for its items and supplier."""
    tables = Workspace(spark, data_dir)
    return anomalies.detect_invoice_amount_anomalies(tables["stage_invoices"])
