"""Staging jobs for a directory of source tables. Each overwrites its table and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.warehouse import Workspace


def stage_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the supplier master with one row per id, a canonical category and a tax-id format flag."""
    return Workspace(spark, data_dir).publish("stage_suppliers")


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, deduplicate and flag invoices, then write them by month, sorted by supplier and area."""
    return Workspace(spark, data_dir).publish("stage_invoices")


def stage_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the monthly price index and recompute its deflator."""
    return Workspace(spark, data_dir).publish("stage_cpi")


def stage_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the monthly exchange rates."""
    return Workspace(spark, data_dir).publish("stage_fx")


def stage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the savings projections and assign feasibility tiers."""
    return Workspace(spark, data_dir).publish("stage_savings")


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw invoice row that staging drops or flags, with its reason codes."""
    return Workspace(spark, data_dir).publish("invoice_quarantine")
