"""Parse the small, manually maintained lookup tables: CPI, exchange rates and savings projections.

Duplicates are kept so the data quality checks can report them; the dimensions deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate, try_divide, when

from outlay import policy
from outlay.functions.dates import parse_dmy_date, parse_local_timestamp
from outlay.functions.numbers import (
    parse_locale_number,
    parse_percent_as_fraction,
    parse_integer,
)
from outlay.functions.text import title_case, trim_text
from outlay.functions.tiers import assign_tier

SAVINGS_RATES = ("kpi_min", "kpi_max", "variacion")


def stage_cpi(raw_cpi: DataFrame) -> DataFrame:
    """Parse the monthly price index and recompute its deflator as base CPI divided by monthly CPI.

    The source's ratio is corrupted; it is kept unchanged for auditing and never used.
    """
    parsed = trim_text(
        raw_cpi.filter("periodo_ipc IS NOT NULL"), untouched=["coeficiente"]
    ).select(
        parse_integer("periodo_ipc").alias("periodo_ipc"),
        parse_local_timestamp("fecha_ipc").alias("fecha_ipc"),
        parse_locale_number("ipc").alias("ipc"),
        parse_locale_number("ipc_fecha_max").alias("ipc_fecha_max"),
        parse_dmy_date("fecha_ipc_max").alias("fecha_ipc_max"),
        col("coeficiente").alias("coeficiente_raw"),
    )
    return parsed.withColumn(
        "coeficiente", try_divide("ipc_fecha_max", "ipc").cast("decimal(28,9)")
    )


def stage_fx(raw_fx: DataFrame) -> DataFrame:
    """Parse the monthly exchange rates, expressed in local currency per USD."""
    return trim_text(raw_fx.filter("periodo IS NOT NULL")).select(
        parse_integer("periodo").alias("periodo"),
        parse_locale_number("tipo_cambio").alias("tipo_cambio"),
        col("tipo_cambio").alias("tipo_cambio_raw"),
    )


def stage_savings(raw_savings: DataFrame) -> DataFrame:
    """Parse the savings projections, convert rates to fractions and assign a feasibility tier."""
    without_percent_signs = raw_savings.filter("rubros IS NOT NULL").withColumns(
        {rate: translate(rate, "%", "") for rate in SAVINGS_RATES}
    )
    parsed = trim_text(without_percent_signs).select(
        title_case("rubros").alias("rubros"),
        parse_locale_number("factibilidad").alias("factibilidad"),
        *(parse_percent_as_fraction(rate).alias(rate) for rate in SAVINGS_RATES),
    )
    threshold_tier = assign_tier(
        "factibilidad",
        policy.FEASIBILITY_TIERS,
        policy.LOWEST_FEASIBILITY,
        inclusive=True,
    )
    assured_tier = when(col("factibilidad") == 1, policy.ASSURED_FEASIBILITY)
    return parsed.withColumn(
        "factibilidad_tier", assured_tier.otherwise(threshold_tier)
    )
