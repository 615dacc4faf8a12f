"""Tests for forecasts and predictions: holdout accuracy, data leakage and determinism."""

import math
import random
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, expr, when

from outlay import Workspace
from outlay.learning import anomalies, categories, forecast, jobs
from outlay.sources.scratch import materialize
from outlay.sourcing.items import invoice_items
from tests.support import ReferenceDatabase, make_df, collect_sorted_rows

FACT_SCHEMA = "area_interna string, periodo bigint, monto_usd double"


def make_fact_df(spark, monthly_spend: dict[str, list[float]]):
    """Build a fact table with one invoice per area and month from January 2023 and no inflation."""
    rows = [
        (area, (2023 + month // 12) * 100 + month % 12 + 1, float(amount))
        for area, amounts in monthly_spend.items()
        for month, amount in enumerate(amounts)
    ]
    return make_df(spark, rows, FACT_SCHEMA).selectExpr(
        "*",
        "monto_usd AS monto_homogeneo_usd",
        "monto_usd > 0 AS monto_positivo",
        "true AS fecha_ok",
        *(f"1 AS {name}" for name in ("tc_periodo", "deflation_coeff", "tc_base")),
    )


def to_month_index(period: int) -> int:
    return period // 100 * 12 + period % 100


def compute_error_ratio(backtest) -> float:
    return sum(abs(row.forecast_usd - row.actual_usd) for row in backtest) / sum(
        abs(row.baseline_usd - row.actual_usd) for row in backtest
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    return materialize(workspace["stage_invoices"]), materialize(
        workspace["dim_suppliers"]
    )


@pytest.mark.parametrize(
    ("tables", "limit"), [("sample_dir", 2), ("large_sample_dir", 0.8)]
)
def test_backtest_error_relative_to_mean_baseline(request, spark, tables, limit):
    backtest = jobs.area_spend_backtest(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert compute_error_ratio(backtest) <= limit


def test_forecast_and_backtest_are_consistent_with_history(spark, awkward_dir):
    monthly = ReferenceDatabase(awkward_dir).sql(
        """SELECT area_interna, periodo, sum(monto_homogeneo_usd) AS usd FROM spend_facts
           WHERE area_interna IS NOT NULL GROUP BY ALL HAVING usd IS NOT NULL""",
        "spend_facts",
    )
    history = {
        (area, to_month_index(period)): usd for area, period, usd in monthly.fetchall()
    }
    areas = {area for area, _ in history}
    last_month = max(month for _, month in history)

    def collect_by_month(job):
        rows = job(spark, awkward_dir).collect()
        return {(row.area_interna, to_month_index(row.periodo)): row for row in rows}

    forecasts = collect_by_month(jobs.area_spend_forecast)
    holdout = collect_by_month(jobs.area_spend_backtest)
    assert set(forecasts) == {
        (area, last_month + step) for area in areas for step in range(1, 7)
    }
    assert set(holdout) == {
        (area, last_month - step) for area in areas for step in range(6)
    }
    for (area, month), row in forecasts.items():
        assert row.last_year_usd == pytest.approx(history.get((area, month - 12), 0))
        assert 0 <= row.lower_usd <= row.forecast_usd <= row.upper_usd < math.inf
    for (area, month), row in holdout.items():
        baseline_amounts = [
            history.get((area, last_month - step), 0) for step in range(6, 18)
        ]
        assert row.actual_usd == pytest.approx(history.get((area, month), 0))
        assert row.baseline_usd == pytest.approx(fmean(baseline_amounts))


def test_prediction_intervals_have_about_95_percent_coverage(spark):
    rng = random.Random(8)
    spend = {
        f"area {phase}": [
            1000
            + 5 * month
            + 300 * math.sin(math.pi * month / 6 + phase)
            + rng.gauss(0, 50)
            for month in range(42)
        ]
        for phase in range(80)
    }
    train_df = make_fact_df(
        spark, {area: amounts[:36] for area, amounts in spend.items()}
    )
    within_interval = [
        row.lower_usd
        <= spend[row.area_interna][35 + row.periodo % 100]
        <= row.upper_usd
        for row in forecast.forecast_area_spend(train_df).collect()
    ]
    assert 0.9 <= fmean(within_interval) <= 0.995


def test_holdout_amounts_do_not_leak_into_backtest(spark):
    training = [100 + 40 * (month % 5) for month in range(20)]
    low_df, high_df = (
        forecast.backtest_area_spend(
            make_fact_df(spark, {"a": training + holdout, "new": [0] * 20 + holdout})
        )
        for holdout in ([90] * 6, [9000] * 6)
    )
    assert collect_sorted_rows(low_df.drop("actual_usd")) == collect_sorted_rows(
        high_df.drop("actual_usd")
    )


def test_short_histories(spark):
    forecasts = forecast.forecast_area_spend(
        make_fact_df(spark, {"a": [500]})
    ).collect()
    assert [row.forecast_usd for row in forecasts] == [500] * 6
    assert all(0 <= row.lower_usd < 500 < row.upper_usd < math.inf for row in forecasts)
    assert forecast.backtest_area_spend(make_fact_df(spark, {"a": [500] * 6})).isEmpty()
    assert (
        forecast.backtest_area_spend(make_fact_df(spark, {"a": [500] * 7})).count() == 6
    )
    assert forecast.forecast_area_spend(make_fact_df(spark, {})).isEmpty()


def test_categories_are_predicted_for_every_supplier_with_invoice_items(
    spark, sample_dir
):
    rows = jobs.supplier_category_prediction(spark, sample_dir).collect()
    expected_suppliers = ReferenceDatabase(sample_dir).sql(
        """SELECT DISTINCT id_proveedor, nullif(category, '') FROM invoice_items
           LEFT JOIN dim_suppliers USING (id_proveedor) WHERE id_proveedor <> ''""",
        "invoice_items",
        "dim_suppliers",
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_suppliers.fetchall())
    labelled = [row for row in rows if row.known_category]
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in labelled
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert (
        fmean(row.predicted_category == row.known_category for row in labelled) >= 0.9
    )


def test_supplier_label_does_not_leak_into_own_prediction(awkward):
    invoices, suppliers = awkward

    def predict(own_label: str, other_labels: str = "category"):
        label = expr(f"IF(id_proveedor = 'P03', {own_label}, {other_labels})")
        predictions = categories.predict_supplier_categories(
            invoice_items(invoices), suppliers.withColumn("category", label)
        )
        return predictions.filter("id_proveedor = 'P03'").first()[2:]

    assert predict("'Hardware'") == predict("'Unheard Of'") == predict("NULL")
    assert predict("'Hardware'", other_labels="NULL") == (None, None)


def test_expected_amounts_outperform_median_baseline(spark, sample_dir):
    rows = jobs.invoice_amount_anomalies(spark, sample_dir).collect()
    spend = ReferenceDatabase(sample_dir)["spend_facts"].project(
        "id_factura, monto_usd"
    )
    assert sorted(row[:2] for row in rows) == sorted(spend.fetchall())
    median_amount = median(row.monto_usd for row in rows)
    baseline_error = fmean(abs(math.log(row.monto_usd / median_amount)) for row in rows)
    assert (
        fmean(abs(math.log(row.amount_ratio)) for row in rows) <= 0.8 * baseline_error
    )
    assert all(
        row.is_anomaly == (float(row.monto_usd) / row.expected_usd > 5) for row in rows
    )
    assert 0 < fmean(row.is_anomaly for row in rows) <= 0.05


def test_invoice_amount_does_not_leak_into_own_expected_amount(awkward):
    invoices, _ = awkward
    target_id = (
        invoices.filter("monto_positivo AND fecha_ok AND articulos = 'A|B'")
        .first()
        .id_factura
    )
    is_target = col("id_factura") == target_id
    amount = when(is_target, 9e9).otherwise(col("monto_usd"))
    inflated_df = invoices.withColumn("monto_usd", amount)
    original_row, inflated_row, isolated_row = (
        anomalies.detect_invoice_amount_anomalies(df).filter(is_target).first()
        for df in (invoices, inflated_df, invoices.filter(is_target))
    )
    assert (
        inflated_row.expected_usd == original_row.expected_usd
        and inflated_row.is_anomaly
    )
    assert 0 < isolated_row.expected_usd < math.inf


def test_invoices_contribute_to_item_means_regardless_of_item_count(spark):
    rows = [(f"small {i}", "S", 500.0, "common") for i in range(300)]
    for item_count in (12, 13, 240):
        items = "|".join(f"{item_count}-{item}" for item in range(item_count))
        rows += [
            (f"{item_count} {i}", None, 100_000.0, items)
            for i in range(10 * item_count)
        ]
    rows += [(f"cheap {i}", None, 10.0, "common") for i in range(3000)]
    invoices = make_df(
        spark,
        rows,
        "id_factura string, id_proveedor string, monto_usd double, articulos string",
    ).selectExpr("*", "true AS monto_positivo", "true AS fecha_ok")
    multi_item_rows = (
        anomalies.detect_invoice_amount_anomalies(invoices)
        .filter("monto_usd > 500")
        .collect()
    )
    assert len(multi_item_rows) == 2650
    assert all(
        70_000 < row.expected_usd < 100_000 and not row.is_anomaly
        for row in multi_item_rows
    )


def test_expected_amounts_do_not_depend_on_partitioning(awkward):
    invoices, _ = awkward
    coalesced_rows = collect_sorted_rows(
        anomalies.detect_invoice_amount_anomalies(invoices.coalesce(1))
    )
    assert (
        collect_sorted_rows(
            anomalies.detect_invoice_amount_anomalies(invoices.repartition(7))
        )
        == coalesced_rows
    )
    assert all(
        0 < expected_usd < math.inf for _, _, expected_usd, _, _ in coalesced_rows
    )
