"""Tests comparing generic operators with brute force, using groups that span many partitions."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from outlay.operators import set_cover
from outlay.operators.components import connected_components
from outlay.operators.dedup import keep_first, deduplicate_by_max
from outlay.operators.intervals import with_best_in_force
from outlay.operators.joins import require_unique
from outlay.operators.ordered import (
    with_adjacent_rows,
    with_previous_row,
    with_running_totals,
)
from outlay.operators.set_cover import find_minimal_cover
from tests.support import (
    assert_same_rows,
    make_df,
    greedy_cover_size,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [(rng.choice(groups), rng.randrange(4), row_id) for row_id in range(600)]
    return rows + [("single", 0, 600)]


def group_sorted_rows(rows, key):
    groups = defaultdict(list)
    for row in sorted(rows, key=key):
        groups[row[0]].append(row)
    return groups.values()


def test_adjacent_rows_across_partitions(spark, many_slices, skewed_rows):
    rows = [row for row in skewed_rows if row[0]]
    expected = []
    for group in group_sorted_rows(rows, key=lambda row: row[1:]):
        padded = [None, *(row[1:] for row in group), None]
        expected += [
            (*row, i + 1, padded[i], padded[i + 2]) for i, row in enumerate(group)
        ]
    result_df = with_adjacent_rows(
        make_df(spark, rows, "key string, a int, b int"), ["key"], ["a", "b"]
    )
    assert_same_rows(result_df.collect(), expected)


def test_keep_first_orders_by_code_points_with_nulls_last(spark):
    ligature = "\N{LATIN SMALL LIGATURE FI}"
    emoji = "\N{GRINNING FACE}"
    rows = [("k", None, "a"), ("k", "z", None), ("k", "z", "é")]
    rows += [("u", emoji, ""), ("u", ligature, "")]
    deduped_df = keep_first(
        make_df(spark, rows, "id string, a string, b string"), "id", n=count("*")
    )
    assert collect_sorted_rows(deduped_df) == [
        ("k", "z", "é", 3),
        ("u", ligature, "", 2),
    ]


def test_deduplicate_by_max_prefers_non_null_values(spark):
    df = make_df(
        spark,
        [(1, "x", None), (1, "y", -5), (2, "z", None)],
        "id int, tag string, n int",
    )
    assert collect_sorted_rows(deduplicate_by_max(df, ["id"], ["n"])) == [
        (1, "y", -5),
        (2, "z", None),
    ]


def test_require_unique_raises_only_on_duplicate_key(spark):
    valid_df = make_df(
        spark, [(1, "a"), (None, "b"), (None, "c")], "id int, name string"
    )
    assert collect_sorted_rows(require_unique(valid_df, "id", "dim")) == [(1, "a")]
    with pytest.raises(Exception, match="dim.id is not unique: 1"):
        require_unique(valid_df.union(valid_df), "id", "dim").collect()


def test_running_totals_across_partitions(spark, many_slices, skewed_rows):
    result_df = with_running_totals(
        make_df(spark, skewed_rows, "team string, score int, id int"),
        ["team"],
        [desc("score"), "id"],
        {"place": lit(1), "so_far": col("score")},
    )
    expected = [
        (*row, rank, total)
        for group in group_sorted_rows(skewed_rows, lambda row: (-row[1], row[2]))
        for rank, (row, total) in enumerate(
            zip(group, accumulate(row[1] for row in group)), 1
        )
    ]
    assert_same_rows(result_df.collect(), expected)


def test_previous_row_across_partitions(spark, many_slices, skewed_rows):
    df = make_df(spark, skewed_rows, "team string, score int, id int")
    expected = [
        (*row, previous and previous[1:])
        for group in group_sorted_rows(skewed_rows, lambda row: row[1:])
        for previous, row in zip([None, *group], group)
    ]
    result_df = with_previous_row(df, ["team"], ["score", "id"], "before")
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(("best", "brute_force"), [(F.min, min), (F.max, max)])
def test_interval_lookup_matches_range_join(spark, best, brute_force):
    rng = random.Random(2)
    start = date(2025, 1, 1)
    intervals = [("all", date.min, date.max, 5), ("all", start, date.max, 4)]
    for _ in range(200):
        valid_from = start + timedelta(rng.randrange(600))
        valid_to = valid_from + timedelta(rng.choice([0, 1, 2, 7, 30, 100]))
        intervals.append(
            (rng.choice("aaab"), valid_from, valid_to, rng.randrange(1000))
        )
    days = [start + timedelta(offset) for offset in range(-3, 720)]
    days += [date.min, date.max, start, None]
    lookups = [(key, day) for key in ("a", "b", "all", "unknown", None) for day in days]

    result_df = with_best_in_force(
        make_df(spark, lookups, "key string, day date"),
        "day",
        make_df(
            spark, intervals, "key string, valid_from date, valid_to date, price int"
        ),
        ["key"],
        "price",
        best,
    )

    def get_prices(key, day):
        key_intervals = (interval[1:] for interval in intervals if interval[0] == key)
        return [
            price
            for valid_from, valid_to, price in key_intervals
            if day and valid_from <= day <= valid_to
        ]

    expected = [
        (key, day, brute_force(get_prices(key, day), default=None))
        for key, day in lookups
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    components = {
        0: [(node, node + 1) for node in range(150)],
        1000: list(zip(shuffled, shuffled[1:])),
        2000: [(2300, leaf) for leaf in range(2000, 2300)],
        3000: [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)],
        4000: [(4000, 4000)],
    }
    all_edges = [edge for edges in components.values() for edge in edges]
    expected = {
        (node, root)
        for root, edges in components.items()
        for edge in edges
        for node in edge
        if node != root
    }
    assert_same_rows(
        connected_components(make_df(spark, all_edges, "a int, b int")).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("sets", "elements", "pairs"), [(1500, 400, 15000), (300, 600, 1500), (1, 1, 0)]
)
def test_set_cover_is_complete_minimal_and_near_greedy_size(
    spark, sets, elements, pairs
):
    rng = random.Random(4)
    memberships = {(rng.randrange(sets), rng.randrange(elements)) for _ in range(pairs)}
    cover_df = find_minimal_cover(
        make_df(spark, memberships, "owner int, item int"), "owner", ["item"]
    )
    selected = [set_id for (set_id,) in cover_df.collect()]
    coverage = Counter(item for set_id, item in memberships if set_id in selected)
    assert set(coverage) == {item for _, item in memberships}
    required = {
        set_id
        for set_id, item in memberships
        if set_id in selected and coverage[item] == 1
    }
    assert sorted(selected) == sorted(required)
    assert len(selected) <= 1.25 * greedy_cover_size(memberships)


def test_set_cover_converges_quickly_on_chain_of_growing_sets(spark, monkeypatch):
    memberships = [
        (size, size * size // 4 + offset)
        for size in range(1, 300)
        for offset in range(size + 1)
    ]
    ballot_spy = Mock(wraps=set_cover._ballot)
    monkeypatch.setattr(set_cover, "_ballot", ballot_spy)
    cover_df = find_minimal_cover(
        make_df(spark, memberships, "owner int, item int"), "owner", ["item"]
    )
    assert cover_df.count() <= 1.25 * greedy_cover_size(memberships)
    assert ballot_spy.call_count <= 20
