"""Monthly spend forecasts per area.

The model is (level + damped trend + annual harmonic) x company-wide seasonal index. The index
pools all areas and captures sharp shared effects such as the year-end peak. The trend and the
harmonic (a 12-month sinusoid) are fitted per area and shrunk towards zero according to the area's
noise, so a small area falls back to its recent average.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit

from outlay.functions.dates import period_to_month_index, month_index_to_period
from outlay.sources.scratch import materialize
from outlay.staging.invoices import IS_VALID_SPEND

HORIZON_MONTHS = 6
TREND_DAMPING = 0.5
# Shrink each seasonal index towards 1, with a prior worth half a year of no seasonal effect.
INDEX_PRIOR_YEARS = 0.5
MIN_SEASONAL_INDEX = 0.1
Z_95 = 1.96


def forecast_area_spend(fact: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast each area's adjusted spend for `horizon` months, with a 95% prediction interval."""
    return _forecast(fact, horizon, held_out=0).select(
        "area_interna",
        "periodo",
        "last_year_usd",
        "forecast_usd",
        "lower_usd",
        "upper_usd",
    )


def backtest_area_spend(fact: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Backtest the forecast on the last `horizon` months, with a 12-month average as baseline."""
    return _forecast(fact, horizon, held_out=horizon).select(
        "area_interna", "periodo", "actual_usd", "baseline_usd", "forecast_usd"
    )


def _forecast(fact: DataFrame, horizon: int, held_out: int) -> DataFrame:
    history_df = materialize(_aggregate_monthly_spend(fact))
    # Safe to collect: one row per calendar month, regardless of the number of areas.
    totals = dict(
        history_df.groupBy("month").agg(F.sum("spend").cast("double")).collect()
    )
    train_start = min(totals, default=0)
    train_end = max(totals, default=0) - held_out
    seasonal_indexes = _compute_seasonal_indexes(
        [totals.get(month, 0.0) for month in range(train_start, train_end + 1)]
    )

    month_spine_df = (
        history_df.select("area_interna")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({train_start}, {train_end + horizon})) AS month",
            "0 AS spend",
        )
    )
    series_df = (
        history_df.unionByName(month_spine_df)
        .filter(lit(train_start <= train_end))
        .repartition("area_interna")
        .groupBy("area_interna", "month")
        .agg(F.sum("spend").cast("double").alias("actual_usd"))
        .withColumn(
            "index",
            lit(seasonal_indexes)[((col("month") - train_start) % 12).cast("int")],
        )
        .selectExpr(
            "*", f"month - {train_end} AS t", "pi() * (month % 12) / 6 AS angle"
        )
    )
    return _predict(_fit(series_df)).withColumn(
        "periodo", month_index_to_period("month")
    )


def _aggregate_monthly_spend(fact: DataFrame) -> DataFrame:
    """Compute adjusted spend per area and month, summing decimals first for reproducibility."""
    conversion_columns = ["tc_periodo", "deflation_coeff", "tc_base"]
    return (
        fact.filter(IS_VALID_SPEND)
        .dropna(subset=["area_interna", "monto_homogeneo_usd"])
        .groupBy(
            "area_interna",
            period_to_month_index("periodo").alias("month"),
            *conversion_columns,
        )
        .agg(F.sum("monto_usd").cast("double").alias("nominal"))
        .selectExpr(
            "area_interna",
            "month",
            "cast(nominal * tc_periodo * deflation_coeff / tc_base AS decimal(38,10)) AS spend",
        )
    )


def _compute_seasonal_indexes(totals: Sequence[float]) -> list[float]:
    """Return 12 seasonal indexes relative to the trend, starting at the first month of `totals`."""
    mean = fmean(totals) if len(totals) >= 12 else 0
    if mean <= 0:
        return [1.0] * 12
    yearly_changes = [later - earlier for earlier, later in zip(totals, totals[12:])]
    slope = fmean(yearly_changes or [0]) / 12
    midpoint = (len(totals) - 1) / 2
    effects = [
        (total - slope * (t - midpoint)) / mean - 1 for t, total in enumerate(totals)
    ]
    return [
        max(
            MIN_SEASONAL_INDEX,
            1 + sum(month_effects) / (len(month_effects) + INDEX_PRIOR_YEARS),
        )
        for month_effects in (effects[month::12] for month in range(12))
    ]


def _fit(series: DataFrame) -> DataFrame:
    """Return the forecast months (`t` > 0) with their area's training statistics."""
    ordered_window = Window.partitionBy("area_interna").orderBy("t")
    area_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Estimate trend and noise from year-on-year changes, which are free of seasonality.
    training_df = series.selectExpr(
        "*", "IF(t <= 0, actual_usd / index, NULL) AS y", "IF(t <= 0, t, NULL) AS x"
    ).withColumns(
        {
            "change": col("y") - lag("y", 12).over(ordered_window),
            "last_year_usd": lag("actual_usd", 12, 0.0).over(ordered_window),
        }
    )
    trend_exprs = {
        "months": "count(y)",
        "baseline_usd": "avg(IF(x > -12, actual_usd, NULL))",
        "level": "avg(IF(x > -12, y, NULL))",
        "yearly_change": "avg(change)",
        "change_variance": "var_samp(change)",
    }
    harmonic_exprs = {
        "cos_moment": "covar_pop(detrended, cos(angle))",
        "sin_moment": "covar_pop(detrended, sin(angle))",
        "variance": "var_pop(detrended)",
    }
    return (
        training_df.withColumns(
            {name: expr(sql).over(area_window) for name, sql in trend_exprs.items()}
        )
        .selectExpr(
            "*",
            "coalesce(yearly_change / 12, 0) AS slope",
            "y - slope * x AS detrended",
        )
        .withColumns(
            {name: expr(sql).over(area_window) for name, sql in harmonic_exprs.items()}
        )
        .filter("t > 0")
    )


def _predict(fitted: DataFrame) -> DataFrame:
    """Compute forecasts and intervals from the fitted statistics, using lateral column aliases."""
    return fitted.selectExpr(
        "*",
        # The level is the mean of the last twelve months, centred at t = -5.5.
        f"{TREND_DAMPING} * slope * (t + 5.5) AS trend",
        "2 * (cos_moment * cos(angle) + sin_moment * sin(angle)) AS wave",
        "IF(months >= 12, 2 * (pow(cos_moment, 2) + pow(sin_moment, 2)), 0) AS wave_variance",
        """greatest((variance - wave_variance) * months / greatest(months - 4, 1),
                    change_variance / 2,
                    IF(months < 3, level * level, 0)) AS noise""",
        # Each term's shrinkage weight is max(0, 1 - sampling variance / squared estimate).
        """greatest(0, 1 - try_divide(change_variance, (months - 12) * pow(yearly_change, 2)))
           AS trend_weight""",
        "greatest(0, 1 - try_divide(2 * noise, months * wave_variance)) AS wave_weight",
        "greatest(0, index * (level + trend_weight * trend + wave_weight * wave)) AS point",
        f"{Z_95} * index * sqrt(noise * (1 + 3 / least(months, 12)) + trend * trend) AS margin",
        "round(point, 2) AS forecast_usd",
        "round(greatest(point - margin, 0), 2) AS lower_usd",
        "round(point + margin, 2) AS upper_usd",
    )
