"""Compare savings realized since the baseline with the target and the projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from outlay import policy
from outlay.functions.text import distinct_items
from outlay.sourcing.candidates import BASE_SAVING_RATE
from outlay.staging.invoices import IS_VALID_SPEND


def compare_realized_to_projected_savings(
    fact: DataFrame,
    categories: DataFrame,
    baseline_periods: tuple[int, int] = policy.SAVINGS_BASELINE_PERIODS,
) -> DataFrame:
    """Compare each category's post-baseline spend with the same purchases at baseline prices.

    Invoices have no quantities, so the adjusted amount of a single-item invoice is a proxy for the
    item's price. Only items purchased both during and after the baseline are included.
    """
    baseline_start, baseline_end = baseline_periods
    single_item_invoices = (
        fact.filter(f"{IS_VALID_SPEND} AND periodo >= {baseline_start}")
        .dropna(subset=["category", "monto_homogeneo_usd"])
        .withColumn("skus", distinct_items("articulos"))
        .filter("size(skus) = 1")
    )
    item_spend = single_item_invoices.groupBy("category", expr("skus[0]")).agg(
        expr(
            f"avg(IF(periodo <= {baseline_end}, monto_homogeneo_usd, NULL)) AS baseline_price"
        ),
        expr(f"count_if(periodo > {baseline_end}) AS reviewed"),
        expr(f"sum(IF(periodo > {baseline_end}, monto_homogeneo_usd, NULL)) AS paid"),
    )
    category_spend = (
        item_spend.filter("baseline_price IS NOT NULL AND reviewed > 0")
        .groupBy("category")
        .agg(
            F.sum("reviewed").alias("invoice_count"),
            expr("sum(baseline_price * reviewed) AS baseline_usd"),
            F.sum("paid").alias("actual_usd"),
        )
    )
    return (
        category_spend.join(categories, "category", "left")
        .selectExpr(
            *category_spend.columns,
            "round(baseline_usd - actual_usd, 2) AS realized_usd",
            f"baseline_usd * factibilidad * ({BASE_SAVING_RATE}) AS projected_usd",
        )
        .selectExpr(
            "*",
            f"realized_usd >= baseline_usd * {policy.SAVINGS_TARGET} AS target_met",
            "realized_usd >= projected_usd AS projection_met",
        )
    )
