"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in the longest path, the edge count never grows, and a node's neighbours are only ever
aggregated, so neither long paths nor giant components end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from outlay.operators.joins import lookup
from outlay.sources.scratch import ScratchDir


def connected_components(undirected_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    `undirected_df` is an edge list with two columns of node ids. Returns (`node`, `root`) for
    every connected node except the roots themselves.
    """
    scratch = ScratchDir(undirected_df.sparkSession)
    endpoint_cols = undirected_df.columns
    directed_df = undirected_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = scratch.keep(directed_df.filter("node != root"))
    while True:
        edges_df = scratch.keep(_small_star(_large_star(edges_df)), instead_of=edges_df)
        if _is_star_forest(edges_df):
            return edges_df


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, considering only ids lower than its own.

    Edges are directed from the higher id to the lower one.
    """
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    root_neighbours_df = _smallest_neighbours(edges_df).withColumnRenamed(
        "node", "root"
    )
    return lookup(edges_df, root_neighbours_df, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return (
        lookup(edges_df, _smallest_neighbours(edges_df), ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    )
    convergence_df = endpoints_df.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return convergence_df.filter("unsettled").isEmpty()
