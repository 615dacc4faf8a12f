"""Detection of invoice amounts far above the typical amount for their items and supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from outlay.functions.numbers import ratio
from outlay.functions.text import distinct_items
from outlay.operators.joins import lookup
from outlay.sources.scratch import materialize
from outlay.staging.invoices import IS_VALID_SPEND

ANOMALY_RATIO = 5

# Log amounts are stored as integer thousandths so that sums are exact. Subtracting an invoice's
# own amount then leaves no rounding error, and the order of summation does not matter.
_LOG_UNITS = 1000
# An invoice's weight, split across its items, and the global mean's prior weight in an item's mean.
_INVOICE_WEIGHT = 12
_ITEM_PRIOR = 6
# Exact decimal with enough scale that no item weight rounds to zero in the longest possible list.
_WEIGHT_TYPE = "decimal(13,11)"
# The global mean's prior weight (in invoices) in a supplier's mean, and the fraction of the
# supplier offset that is applied.
_SUPPLIER_PRIOR = 10
_SUPPLIER_EFFECT = 0.5
# Expected amount when there are no other invoices to estimate from.
_FALLBACK_USD = 1000


def detect_invoice_amount_anomalies(invoices: DataFrame) -> DataFrame:
    """Return each invoice's expected amount, actual-to-expected ratio and anomaly flag.

    In log space, the expected amount is the average of the item means plus a fraction of the
    supplier offset. All means are leave-one-out estimates shrunk towards the global mean.
    """
    observations_df = materialize(
        invoices.filter(IS_VALID_SPEND).select(
            "id_factura",
            "id_proveedor",
            "monto_usd",
            distinct_items("articulos").alias("skus"),
            expr(f"int(rint(ln(monto_usd) * {_LOG_UNITS})) AS y"),
        )
    )
    global_stats = observations_df.selectExpr(
        "struct(sum(y) AS total, count(*) AS n)"
    ).scalar()
    supplier_stats_df = observations_df.groupBy("id_proveedor").agg(
        F.sum("y").alias("supplier_total"), count("*").alias("supplier_n")
    )
    expected_df = (
        lookup(
            _with_item_estimates(observations_df), supplier_stats_df, ["id_proveedor"]
        )
        .withColumn("overall", global_stats)
        .selectExpr(
            "*",
            f"""coalesce(try_divide(overall.total - y, overall.n - 1),
                         ln({_FALLBACK_USD}) * {_LOG_UNITS}) AS mean""",
            f"""coalesce((supplier_total - y - (supplier_n - 1) * mean)
                         / (supplier_n - 1 + {_SUPPLIER_PRIOR}), 0) AS supplier_offset""",
        )
        .selectExpr(
            "id_factura",
            "monto_usd",
            f"""exp((from_items + mean_share * mean + {_SUPPLIER_EFFECT} * supplier_offset)
                    / {_LOG_UNITS}) AS expected_usd""",
        )
    )
    return expected_df.withColumn(
        "amount_ratio", ratio("monto_usd", "expected_usd")
    ).withColumn("is_anomaly", col("amount_ratio") > ANOMALY_RATIO)


def _with_item_estimates(observations: DataFrame) -> DataFrame:
    """Estimate each invoice's item-based log amount: `from_items` + `mean_share` x global mean."""
    line_items_df = observations.selectExpr(
        "* EXCEPT (skus)",
        f"cast({_INVOICE_WEIGHT} / greatest(size(skus), 1) AS {_WEIGHT_TYPE}) AS weight",
        "explode_outer(skus) AS sku",
    )
    item_stats_df = line_items_df.groupBy("sku").agg(
        expr("sum(weight * y) AS item_total"), F.sum("weight").alias("item_weight")
    )
    denominator = f"(coalesce(item_weight - weight, 0) + {_ITEM_PRIOR})"

    def fixed_point_mean(numerator: str) -> Column:
        return expr(
            f"sum(bigint({numerator} / {denominator} * 1e6)) / (count(*) * 1e6)"
        )

    return (
        lookup(line_items_df, item_stats_df, ["sku"])
        .groupBy("id_factura", "id_proveedor", "monto_usd", "y")
        .agg(
            fixed_point_mean("coalesce(item_total - weight * y, 0)").alias(
                "from_items"
            ),
            fixed_point_mean(str(_ITEM_PRIOR)).alias("mean_share"),
        )
    )
