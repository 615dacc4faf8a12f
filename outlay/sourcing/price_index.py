"""Compute a monthly price index per category from suppliers' quoted unit prices.

Log prices are fitted by least squares with item and month fixed effects. The item effects drop out
of the normal equations, leaving one equation per month regardless of the number of items. Spark
aggregates those equations. Each category's linear system is bounded in size by the number of
months, so it is solved within a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    ln,
    map_from_entries,
    struct,
)

from outlay.functions.dates import date_to_period
from outlay.marts.fact import join_supplier_attributes
from outlay.operators.frames import with_columns_once

# `weights[i][j]` is the total regression weight of the items quoted in both months i and j.
_WEIGHT_MATRIX_SQL = (
    "transform(months, a -> transform(months, b -> coalesce(a.weights[b.periodo], 0D)))"
)
# Flag the months connected to the anchor month, directly or transitively, through shared items.
_CONNECTED_MONTHS_SQL = """
aggregate(months, transform(months, month -> month.periodo <=> anchor), (reached, step) ->
  zip_with(reached, weights, (known, row) ->
    known OR array_contains(zip_with(row, reached, (weight, to) -> to AND weight > 0), true)))"""
# Augmented matrix with one equation per month. The anchor and disconnected months are fixed at 0.
_EQUATIONS_SQL = """
transform(months, (month, i) -> IF(
  linked[i] AND month.periodo != anchor,
  array_append(transform(weights[i], (weight, j) -> IF(i = j, month.weight, -weight)), month.gap),
  transform(sequence(0, size(months)), j -> double(i = j))))"""
# Gauss-Jordan elimination; the system is diagonally dominant, so no pivoting is needed.
_LOG_PRICE_LEVELS_SQL = """
aggregate(sequence(0, size(months) - 1), equations,
  (system, k) -> transform(system, (row, i) -> zip_with(row, system[k], (own, pivot) ->
    IF(i = k, own / row[k], own - row[k] * pivot / system[k][k]))),
  system -> transform(system, row -> element_at(row, -1)))"""


def compute_category_price_index(
    quotes: DataFrame, suppliers: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Compute category and general price indices per category and month with valid `typed_quotes`.

    The category index is 100 in the anchor month, the category's latest month up to the base
    period. It is null for months not connected to the anchor through shared items. The general
    index is the price level in USD.
    """
    base_period = dim_time.selectExpr(
        "max_by(struct(periodo, tc_periodo), periodo)"
    ).scalar()
    valid_quotes = quotes.filter("valid_on IS NOT NULL").withColumn(
        "periodo", date_to_period("valid_on")
    )
    category_quotes = join_supplier_attributes(
        valid_quotes, suppliers.filter("category != ''"), "category", how="inner"
    )
    linear_systems = (
        _build_monthly_equations(category_quotes)
        .groupBy("category")
        .agg(
            expr(
                "collect_list(struct(periodo, quote_count, weight, gap, weights)) AS all"
            )
        )
        .select(
            "category",
            expr("array_sort(all, (a, b) -> int(a.periodo - b.periodo)) months"),
        )
        .withColumn("base", base_period)
        .withColumn(
            "anchor", expr("array_max(filter(months.periodo, p -> p <= base.periodo))")
        )
    )
    solver_steps = {
        "weights": _WEIGHT_MATRIX_SQL,
        "linked": _CONNECTED_MONTHS_SQL,
        "equations": _EQUATIONS_SQL,
        "levels": _LOG_PRICE_LEVELS_SQL,
    }
    for name, expression in solver_steps.items():
        linear_systems = with_columns_once(linear_systems, {name: expr(expression)})
    price_indices = linear_systems.selectExpr(
        "category",
        "base",
        """inline(transform(months, (month, i) -> struct(
             month.periodo, month.quote_count,
             IF(linked[i], 100 * exp(levels[i]), NULL) AS price_index)))""",
    )
    return price_indices.join(dim_time, "periodo", "left").selectExpr(
        "category",
        "periodo",
        "quote_count",
        "price_index",
        "try_divide(100D * base.tc_periodo, double(tc_periodo) * deflation_coeff) AS general_index",
    )


def _build_monthly_equations(quotes: DataFrame) -> DataFrame:
    """Compute cross-month `weights` and the weighted log-price `gap` per category and month."""
    item_prices = (
        quotes.groupBy("category", "sku", "periodo")
        .agg(count("*").alias("n"), avg(ln("precio_usd")).alias("price"))
        .groupBy("category", "sku")
        .agg(
            expr("collect_list(struct(periodo, n, price)) AS months"),
            F.sum("n").alias("total"),
        )
    )
    weight_expr = "IF(own.periodo = other.periodo, 0, own.n / total * other.n)"
    return (
        item_prices.selectExpr("*", "explode(months) AS own")
        .selectExpr("category", "total", "own", "explode(months) AS other")
        .groupBy("category", "own.periodo", col("other.periodo").alias("versus"))
        .agg(
            expr("sum(IF(own.periodo = other.periodo, own.n, 0)) AS quote_count"),
            expr(f"sum({weight_expr}) AS weight"),
            expr(f"sum({weight_expr} * (own.price - other.price)) AS gap"),
        )
        .groupBy("category", "periodo")
        .agg(
            map_from_entries(collect_list(struct("versus", "weight"))).alias("weights"),
            *(F.sum(name).alias(name) for name in ("quote_count", "weight", "gap")),
        )
    )
