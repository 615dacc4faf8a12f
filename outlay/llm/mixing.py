"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch and split into blocks of equal word counts. Slot
`i` of the mix is assigned to the source whose cumulative weight interval contains the `i`-th van
der Corput point, and a source's `k`-th slot gets its `k`-th block. This keeps every contiguous
range of the mix close to the weights, as well as the mix overall.

Texts are read once, to compute their sizes. Running totals are range-partitioned, so a source may
be of any size; only the table with one row per source is ever processed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from outlay.llm.rows import identity, take_rows
from outlay.llm.words import SPACED_WORD_PATTERN, extract_words
from outlay.operators.frames import with_columns_once
from outlay.operators.joins import lookup
from outlay.operators.ordered import with_running_totals
from outlay.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_CONTENT_COLUMNS = ("source", "text")
_SEGMENT_COLUMNS = (
    "slot",
    "place",
    "source",
    "doc_id",
    "epoch",
    "first_word",
    "n_words",
)
# Minimum number of grid cells for the equi-join of points to cumulative weight intervals.
_GRID_CELLS = 4096


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    - `sources`: `source`, `weight`, `source_size`, `target` and its rounded `quota` of words.
    - `documents`: `doc_id`, `source` and `size` of every input row.
    - `pieces`: the segments of the mix, to be read in `slot`, `place` order. Each is `n_words`
      words of `doc_id`, starting at `first_word`, in one `epoch`. A few slot numbers stay unused.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its words sampled."""
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        targets = self.sources.select("source_key", "source_size", "target")
        return lookup(
            self.documents.join(row_usage, "row", "left"), targets, ["source_key"]
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned `docs` once per epoch that samples at least half of it."""
        copy_counts = (
            self.pieces.filter("first_word = 0 AND 2 * words_in_epoch >= size")
            .groupBy("identity")
            .agg(count("*").alias("copies"))
        )
        return take_rows(docs, copy_counts, _CONTENT_COLUMNS)

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the segments in `pieces` with their `text`, extracted from the planned `docs`.

        Whitespace is preserved, so the segments of a document fully sampled in an epoch concatenate
        to its text. Each document is split into words once, however many segments it has.
        """
        segments = self.pieces.groupBy("row", "identity").agg(
            collect_list(struct(*_SEGMENT_COLUMNS)).alias("cuts")
        )
        texts = docs.select(
            identity(_CONTENT_COLUMNS).alias("identity"), "text"
        ).distinct()
        words = regexp_extract_all("text", lit(SPACED_WORD_PATTERN), 0)

        def with_text(segment: Column) -> Column:
            # Inside a loop, `slice` would copy all the document's words for each segment.
            positions = sequence(
                segment["first_word"], segment["first_word"] + segment["n_words"] - 1
            )
            segment_words = transform(
                positions, lambda position: col("words")[position]
            )
            return segment.withField("text", array_join(segment_words, ""))

        tokenized = with_columns_once(
            lookup(segments, texts, ["identity"], "inner"), {"words": words}
        )
        return tokenized.select(inline(transform("cuts", with_text)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs` (`doc_id`, `source`, `text`).

    `weights` maps sources to weights (0 if unlisted), or is a sequence assigned round-robin to the
    sources in code-point order. Each target is capped at `max_epochs` times its source's size; the
    excess is redistributed to the other sources by weight. Each source contributes exactly its
    target, rounded to a whole word, so its last sampled document may be truncated.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0
    and are never sampled. A long text spans several blocks. Duplicate rows and rows with a null id
    each count as a document. Other columns are ignored, empty input gives an empty mix, and the mix
    is deterministic for a given seed.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_epochs) < 0 or block_words < 1:
        raise ValueError(
            "A mix needs weights, no negative settings and blocks of a word or more."
        )
    documents = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            identity(_CONTENT_COLUMNS).alias("identity"),
            "doc_id",
            "source",
            struct("source").alias("source_key"),
            size(extract_words(col("text"))).cast("long").alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(
            documents, _source_weight(weights), share, max_epochs, block_words
        )
    )
    blocks = _build_shuffled_blocks(documents, sources, block_words, seed)
    return MixPlan(
        sources,
        documents,
        blocks.join(_schedule_blocks(sources), ["source_key", "block"]),
    )


def _source_order_window():
    return Window.orderBy(asc_nulls_last("source"))


def _exclusive_running_sum(column: str, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_index = (row_number().over(_source_order_window()) - 1) % len(weights)
    return lit([float(weight) for weight in weights])[weight_index]


def _compute_source_targets(
    documents: DataFrame,
    weight: Column,
    share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target word count by closed-form water filling.

    Sources reach their caps in order of cap / weight. Treating all sources before a given one as
    capped gives a lower bound on the words per unit of weight; the largest bound is the true level.
    """
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(try_divide("cap", "weight"), "source")
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", fill_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", fill_window
    )
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    return (
        documents.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", least("cap", F.max("level").over(global_window) * col("weight"))
        )
        .withColumn("quota", least(F.round("target").cast("long"), floor("cap")))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn(
            "blocks_before", _exclusive_running_sum("blocks", _source_order_window())
        )
        .drop("cap", "level")
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to each `block` of each source.

    The first 2^m van der Corput points are evenly spaced, so when 2^m is at least the number of
    blocks, every source gets a slot for each of its blocks.
    """
    num_blocks, num_sources = sources.agg(
        coalesce(F.sum("blocks"), lit(0)), count("*")
    ).first()
    num_bits = max(num_blocks - 1, 1).bit_length()
    cell_width = num_blocks // max(num_sources, _GRID_CELLS) + 1
    points = (
        sources.sparkSession.range(2**num_bits)
        .select(
            col("id").alias("slot"), _reverse_bits(col("id"), num_bits).alias("point")
        )
        .selectExpr(
            "slot",
            f"CAST(point AS DECIMAL(19)) * {num_blocks} DIV {2**num_bits} AS point",
        )
        .withColumn("cell", expr(f"point DIV {cell_width}"))
    )
    cells_expr = f"sequence(blocks_before DIV {cell_width}, (blocks_before + blocks) DIV {cell_width})"
    intervals = sources.withColumn("cell", explode(expr(cells_expr)))
    slots = points.join(intervals, "cell").filter(
        "point - blocks_before BETWEEN 0 AND blocks - 1"
    )
    ranked = with_running_totals(
        slots.select("source_key", "slot", "blocks"),
        ["source_key"],
        ["slot"],
        {"rank": lit(1)},
    )
    return ranked.filter("rank <= blocks").selectExpr(
        "source_key", "rank - 1 AS block", "slot"
    )


def _reverse_bits(number: Column, num_bits: int) -> Column:
    bits = (shiftright(number, position).bitwiseAND(1) for position in range(num_bits))
    return reduce(lambda acc, bit: shiftleft(acc, 1) + bit, bits)


def _build_shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled epochs, up to its quota, into one row per document and block."""
    quotas = sources.filter("quota > 0").select("source_key", "source_size", "quota")
    epochs_expr = "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch"
    doc_epochs = lookup(
        documents.filter("size > 0"), quotas, ["source_key"], "inner"
    ).selectExpr("source_key", "row", "identity", "size", "quota", epochs_expr)
    shuffle_order = [
        "epoch",
        xxhash64(lit(seed), "epoch", "identity"),
        "identity",
        "row",
    ]
    blocks_expr = f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    return (
        with_running_totals(
            doc_epochs, ["source_key"], shuffle_order, {"through": col("size")}
        )
        .selectExpr("*", "through - size AS start", "least(through, quota) AS stop")
        .filter("start < stop")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .withColumn("begin", greatest("start", col("block") * block_words))
        .selectExpr(
            "source_key",
            "source_key.source",
            "block",
            f"begin % {block_words} AS place",
            "row",
            "identity",
            "identity.doc_id",
            "size",
            "epoch",
            "stop - start AS words_in_epoch",
            "begin - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - begin AS n_words",
        )
    )
