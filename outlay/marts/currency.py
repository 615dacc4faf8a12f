"""Convert nominal dollars to the constant dollars of a base month.

An amount is converted to local currency at its month's exchange rate, adjusted for inflation to the
base month using the price index, and converted back at the base month's rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by

from outlay.functions.dates import period_start
from outlay.functions.numbers import ratio
from outlay.staging.invoices import IS_VALID_SPEND

EXAMPLE_USD = 10_000


def join_month_attributes(df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Left join `months_df` on its unique key `periodo`, with no fallback to adjacent months."""
    # Four-digit years allow at most 119,988 valid months, so this is always safe to broadcast.
    valid_months_df = months_df.filter(period_start("periodo").isNotNull())
    return df.join(broadcast(valid_months_df), "periodo", "left")


def with_adjusted_amount(df: DataFrame, time_df: DataFrame) -> DataFrame:
    """Add month attributes, `tc_base`, and `monto_usd` converted to pesos and constant dollars."""
    base_rate = time_df.agg(max_by("tc_periodo", "periodo")).scalar()
    # A precomputed monthly factor (exactly 1 in the base period) avoids per-row decimal division.
    factor = ratio(expr("double(tc_periodo) * deflation_coeff"), base_rate)
    return (
        join_month_attributes(df, time_df.withColumn("adjustment", factor))
        .withColumns(
            {
                "tc_base": base_rate,
                "monto_ars_nominal": expr(
                    "cast(monto_usd * tc_periodo AS decimal(38,8))"
                ),
                "monto_homogeneo_usd": expr("monto_usd * adjustment"),
            }
        )
        .drop("adjustment")
    )


def build_deflator_table(
    time_df: DataFrame, fx_df: DataFrame, base_period: int
) -> DataFrame:
    """Return each month's deflator and the value of its USD 10,000 in base-period dollars.

    Only months present in `fx_df` are included. The result is empty if it lacks `base_period`.
    """
    rates_df = fx_df.groupBy("periodo").agg(F.max("tipo_cambio").alias("tc_periodo"))
    base_rate_df = rates_df.filter(col("periodo") == base_period)
    adjusted_ars = expr(
        f"cast(tc_periodo * {EXAMPLE_USD} AS decimal(18,0)) * deflation_coeff"
    )
    return (
        time_df.join(rates_df, "periodo", "left_semi")
        .filter(base_rate_df.exists())
        .withColumn("tc_base", base_rate_df.select("tc_periodo").scalar())
        .select(
            col("periodo").alias("periodo_ipc"),
            "ipc",
            "ipc_fecha_max",
            col("deflation_coeff").cast("decimal(28,6)"),
            "tc_periodo",
            "tc_base",
            F.round(ratio(adjusted_ars, "tc_base"), 2).alias(
                "ejemplo_10k_usd_homogeneo"
            ),
        )
    )


def rebase_constant_currency(
    fact_df: DataFrame, time_df: DataFrame, base_period: int
) -> DataFrame:
    """Return spend per area and month in `base_period` dollars, including each conversion step."""

    def get_base_value(column: str) -> Column:
        return time_df.filter(col("periodo") == base_period).select(column).scalar()

    return (
        fact_df.filter(IS_VALID_SPEND)
        .groupBy("area_interna", "periodo", "tc_periodo", "ipc")
        .agg(
            F.sum("monto_usd").alias("total_usd"),
            F.sum("monto_homogeneo_usd").alias("usd_current_base"),
        )
        .withColumn("ars_nominal", expr("double(total_usd) * tc_periodo"))
        .withColumn(
            "ars_constant", col("ars_nominal") * ratio(get_base_value("ipc"), "ipc")
        )
        .select(
            "area_interna",
            "periodo",
            "total_usd",
            "ars_nominal",
            "ars_constant",
            ratio("ars_constant", get_base_value("tc_periodo")).alias("usd_rebased"),
            "usd_current_base",
        )
    )
