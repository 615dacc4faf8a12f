"""Supplier category prediction from billed items and supplier names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from outlay.marts.fact import join_supplier_attributes
from outlay.operators.joins import lookup
from outlay.sources.scratch import materialize

# Vote weight per feature type. Every supplier has the "any" feature, a fallback that decides only
# when no other feature is informative. Votes are integers, so their sums do not depend on order.
FEATURE_WEIGHTS = {"item": 1_000_000, "word": 1_000_000, "any": 1_000}


def predict_supplier_categories(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Predict a category and confidence for every supplier id that billed an item, known or not.

    Each feature (a billed item or a word of the name) votes for the most common category among
    the other suppliers that share it, weighted by their agreement. The supplier's own label is
    subtracted from the counts first, so every prediction is an exact leave-one-out estimate.
    """
    features_df = materialize(_extract_features(items, suppliers))
    # Removing one label can only promote the runner-up, so keep just the top two per feature.
    label_counts_df = (
        features_df.filter("known_category IS NOT NULL")
        .groupBy("kind", "clue", col("known_category").alias("label"))
        .agg(count("*").alias("n"))
        .groupBy("kind", "clue")
        .agg(
            F.sum("n").alias("labelled"),
            expr(
                "slice(sort_array(collect_list(struct(n, label)), false), 1, 2) AS leaders"
            ),
        )
    )
    leave_one_out_sql = (
        "struct(top.n - int(top.label <=> known_category) AS n, top.label AS label)"
    )
    weights = ", ".join(
        f"'{kind}', {weight}" for kind, weight in FEATURE_WEIGHTS.items()
    )
    votes_df = (
        lookup(features_df, label_counts_df, ["kind", "clue"])
        .selectExpr(
            "*",
            f"array_max(transform(leaders, top -> {leave_one_out_sql})) AS choice",
            "labelled - int(known_category IS NOT NULL) AS others",
            "IF(choice.n > 0, choice.label, NULL) AS label",
        )
        .groupBy("id_proveedor", "known_category", "label")
        .agg(
            expr(
                f"sum(ceil(map({weights})[kind] * pow(choice.n / (others + 1), 2))) AS votes"
            )
        )
    )
    # Smooth by half a vote so that a single weak feature does not yield high confidence.
    smoothing = FEATURE_WEIGHTS["item"] // 2
    return (
        votes_df.groupBy("id_proveedor", "known_category")
        .agg(
            expr("max(IF(label IS NULL, NULL, struct(votes, label))) AS winner"),
            F.sum("votes").alias("votes"),
        )
        .selectExpr(
            "id_proveedor",
            "known_category",
            "winner.label AS predicted_category",
            f"winner.votes / (votes + {smoothing}) AS confidence",
        )
    )


def _extract_features(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per supplier and distinct feature, with the supplier's label if it has one."""
    # Add one null-SKU row per supplier to generate the 'word' and 'any' features.
    supplier_skus_df = (
        items.filter("id_proveedor != ''")
        .selectExpr("id_proveedor", "explode(array(sku, NULL)) AS sku")
        .distinct()
    )
    words = r"array_distinct(regexp_extract_all(lower(coalesce(supplier_name, '')), r'(\p{L}+)'))"
    return (
        join_supplier_attributes(
            supplier_skus_df, suppliers, "category", "supplier_name"
        )
        .selectExpr(
            "*",
            f"explode(IF(sku IS NULL, array_append({words}, ''), array(sku))) AS clue",
        )
        .selectExpr(
            "id_proveedor",
            "nullif(category, '') AS known_category",
            "CASE WHEN sku IS NOT NULL THEN 'item' WHEN clue = '' THEN 'any' ELSE 'word' END kind",
            "clue",
        )
    )
