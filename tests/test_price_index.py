"""Tests comparing the category price index with a hand-computed case and dense least squares."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from outlay.sourcing.jobs import category_price_index
from tests.support import ReferenceDatabase, assert_same_rows, write_sources

CPI_BY_PERIOD = {"202601": "160", "202602": "200"}


def test_shared_skus_link_months_to_anchor_month(spark, tmp_path):
    quotes = [
        ("S", "1/11/2025", "alone", "7"),
        ("S", "1/12/2025", "A", "10"),
        ("S", "1/1/2026", "A", "20"),
        ("S", "1/1/2026", "B", "4"),
        ("S", "1/2/2026", "B", "5"),
        ("S", "2/2/2026", "B", "0"),
        ("S", "1/3/2026", "B", "6"),
        ("T", "1/3/2026", "B", "6"),
        ("U", "1/2/2026", "B", "6"),
    ]
    categories = {"S": "Hardware", "T": "Catering", "U": ""}
    sources = {
        "cotizaciones": [
            (n, supplier, "a", *rest) for n, (supplier, *rest) in enumerate(quotes)
        ],
        "proveedores": [
            (supplier, None, None, None, category)
            for supplier, category in categories.items()
        ],
        "ipc": [
            (month, None, level, "200", None, None)
            for month, level in CPI_BY_PERIOD.items()
        ],
        "tc": [("1.000", "202602"), ("500", "202601")],
    }
    expected = [
        ("Hardware", 202511, 1, None, None),
        ("Hardware", 202512, 1, 40.0, None),
        ("Hardware", 202601, 2, 80.0, 160.0),
        ("Hardware", 202602, 1, 100.0, 100.0),
        ("Hardware", 202603, 1, 120.0, None),
        ("Catering", 202603, 1, None, None),
    ]
    result_df = category_price_index(spark, write_sources(tmp_path, sources))
    assert_same_rows(result_df.collect(), expected)


def fit_reference_index(quotes: list[tuple], base_month: int) -> dict[int, float]:
    anchor_month = max(
        (month for _, month, _ in quotes if month <= base_month), default=None
    )
    linked_months = {anchor_month}
    for _ in {month for _, month, _ in quotes}:
        linked_skus = {sku for sku, month, _ in quotes if month in linked_months}
        linked_months |= {month for sku, month, _ in quotes if sku in linked_skus}
    if anchor_month is None:
        return {}
    features = [*linked_skus, *linked_months - {anchor_month}]
    samples = [quote for quote in quotes if quote[1] in linked_months]
    design = np.array(
        [[feature in quote[:2] for feature in features] for quote in samples], float
    )
    coefs = dict(
        zip(features, np.linalg.lstsq(design, [quote[2] for quote in samples])[0])
    )
    return {month: float(100 * np.exp(coefs.get(month, 0))) for month in linked_months}


@pytest.mark.parametrize("tables", ["medium_sample_dir", "awkward_dir", "empty_dir"])
def test_price_index_matches_dense_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    reference_db = ReferenceDatabase(data_dir)
    quotes_by_category = defaultdict(list)
    quotes = reference_db.sql(
        """SELECT category, sku, year(quoted_on) * 100 + month(quoted_on), ln(quoted_usd)
           FROM typed_quotes JOIN dim_suppliers USING (id_proveedor)
           WHERE sound AND category <> ''""",
        "typed_quotes",
        "dim_suppliers",
    )
    for category, *quote in quotes.fetchall():
        quotes_by_category[category].append(quote)
    ((base_month,),) = reference_db["dim_time"].max("periodo").fetchall()
    expected = []
    for category, category_quotes in quotes_by_category.items():
        index = fit_reference_index(category_quotes, base_month)
        counts = Counter(month for _, month, _ in category_quotes)
        expected += [
            (category, month, count, index.get(month))
            for month, count in counts.items()
        ]
    result_df = category_price_index(spark, data_dir).drop("general_index")
    assert_same_rows(result_df.collect(), expected)
