"""Parallel greedy set cover that finds a small cover with no redundant sets in a few passes.

Sequential greedy selects one set per step. Here every uncovered element votes for its largest set,
and all sets that win most of their elements' votes are selected at once, as in Berger, Rompel and
Shor, "Efficient NC Algorithms for Set Cover" (1994). A second phase prunes redundant sets. Each
pass processes only the memberships of uncovered elements, and ties are broken by a hash of the set
id, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log, struct, xxhash64

from outlay.operators.frames import union_all
from outlay.operators.joins import lookup
from outlay.sources.scratch import ScratchDir

# Fraction of a set's uncovered elements that must vote for it. At 1 the cover is as small as
# sequential greedy's but takes dozens of passes; at 0.6 it is up to about 10% larger and takes
# about ten.
WINNING_SHARE = 0.6
# Set sizes are compared in logarithmic buckets with this base. With exact sizes, a chain of
# overlapping, slowly growing sets would be resolved at only one set per pass.
SIZE_CLASS_RATIO = 1.1


def find_minimal_cover(
    memberships_df: DataFrame, set_id: str, element: Sequence[str]
) -> DataFrame:
    """Return the ids of sets that cover all elements, where each set uniquely covers at least one.

    `memberships_df` must be unique on the `set_id` and `element` columns, with no nulls in them.
    """
    scratch = ScratchDir(memberships_df.sparkSession)
    memberships_df = memberships_df.select(set_id, *element)

    def filter_by_sets(rows: DataFrame, sets_df: DataFrame) -> DataFrame:
        return lookup(rows, sets_df, [set_id], "left_semi")

    def drop_covered(rows: DataFrame, sets_df: DataFrame) -> DataFrame:
        covered_df = filter_by_sets(rows, sets_df).select(*element).distinct()
        return lookup(rows, covered_df, element, "left_anti")

    def count_votes(rows: DataFrame) -> DataFrame:
        return scratch.keep(_ballot(rows, set_id, element))

    # A set is essential if it is the only one containing some element, so it is in every cover.
    # Selecting these first often leaves only a small fraction of the elements uncovered.
    cover_dfs = [scratch.keep(_find_essential_sets(memberships_df, set_id, element))]
    initial_uncovered_df = uncovered_df = scratch.keep(
        drop_covered(memberships_df, cover_dfs[0])
    )
    selected_dfs = []
    while not uncovered_df.isEmpty():
        selected_dfs.append(
            count_votes(uncovered_df).filter(f"votes >= size * {WINNING_SHARE}")
        )
        superseded_df = None if uncovered_df is initial_uncovered_df else uncovered_df
        uncovered_df = scratch.keep(
            drop_covered(uncovered_df, selected_dfs[-1]), instead_of=superseded_df
        )

    # Prune the selected sets: essential sets are final, and sets with no votes are redundant. The
    # lowest-ranked set is always one or the other, so every pass makes progress.
    uncovered_df = (
        filter_by_sets(initial_uncovered_df, union_all(selected_dfs))
        if selected_dfs
        else uncovered_df
    )
    while not uncovered_df.isEmpty():
        vote_counts_df = count_votes(uncovered_df)
        cover_dfs.append(vote_counts_df.filter("sole_source").select(set_id))
        remaining_df = filter_by_sets(
            drop_covered(uncovered_df, cover_dfs[-1]), vote_counts_df
        )
        uncovered_df = scratch.keep(remaining_df, instead_of=uncovered_df)
    return union_all(cover_dfs)


def _find_essential_sets(
    rows: DataFrame, set_id: str, element: Sequence[str]
) -> DataFrame:
    set_counts_df = rows.groupBy(*element).agg(
        count("*").alias("sources"), F.min(set_id).alias(set_id)
    )
    return set_counts_df.filter("sources = 1").select(set_id).distinct()


def _ballot(rows: DataFrame, set_id: str, element: Sequence[str]) -> DataFrame:
    """Return the size, vote count and essential flag (`sole_source`) of each set with votes."""
    set_sizes_df = rows.groupBy(set_id).agg(
        count("*").alias("size"),
        floor(log(SIZE_CLASS_RATIO, count("*"))).alias("size_class"),
    )
    votes_df = (
        lookup(rows, set_sizes_df, [set_id])
        .groupBy(*element)
        .agg(
            count("*").alias("sources"),
            F.max(struct("size_class", xxhash64(set_id), set_id, "size")).alias("vote"),
        )
    )
    return votes_df.groupBy(f"vote.{set_id}", "vote.size").agg(
        count("*").alias("votes"), (F.min("sources") == 1).alias("sole_source")
    )
