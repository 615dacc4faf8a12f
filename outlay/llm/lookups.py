"""Apply a function to slices of texts, with lookups in hash tables of any size.

Tables within the size limit are fully memory-mapped by every task, with no shuffle. For larger
tables the lookups are shuffled instead: each slice's distinct hashes are routed to their shards, a
task maps one shard at a time to serve them, and the slice is then processed with the responses.
Both strategies produce the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.llm.arrays import run_offsets
from outlay.llm.hash_arrays import HashTable, TableReader
from outlay.llm.workers import text_slices
from outlay.operators.frames import empty_table
from outlay.sources.scratch import ScratchDir

# Size limit for memory-mapping tables on a mounted file system; should fit in the page cache.
MAX_MAPPED_BYTES = 32 * 1024**3
# Size limit for files in other stores, which tasks must copy because they cannot be memory-mapped.
MAX_COPIED_BYTES = 128 * 1024**2

Lookup = Callable[[np.ndarray], np.ndarray]
LookupRequestFn = Callable[[pa.RecordBatch, Sequence[Lookup]], Mapping[int, np.ndarray]]
SliceProcessor = Callable[
    [Iterable[tuple[pa.RecordBatch, Sequence[Lookup]]]], Iterable[pa.RecordBatch]
]

_MESSAGE_SCHEMA = "slice binary, table long, shard long, numbers array<long>"


def fits_one_task(uri: str, size: int, mapped_bytes: int) -> bool:
    return size <= (
        mapped_bytes if uri.startswith("file:") else min(mapped_bytes, MAX_COPIED_BYTES)
    )


def with_mapped_tables(
    texts: DataFrame,
    tables: Sequence[HashTable],
    processor: SliceProcessor,
    output_schema: str,
) -> DataFrame:
    """Apply `processor` to slices of `texts`, with one task-local lookup per table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = [TableReader(table).counts for table in tables]
        yield from processor((rows, lookups) for rows in text_slices(batches))

    return texts.mapInArrow(process_partition, output_schema)


def with_routed_lookups(
    texts: DataFrame,
    tables: Sequence[HashTable],
    processor: SliceProcessor,
    output_schema: str,
    request_fns: Sequence[LookupRequestFn],
) -> DataFrame:
    """Apply `processor` to slices of `texts`, routing the lookups to the table shards.

    The `request_fns` run in order and return the hashes that `processor` will look up, keyed by
    table index. Each may use the results of the lookups requested by earlier ones.
    """
    scratch = ScratchDir(texts.sparkSession)
    message_schema = StructType.fromDDL(_MESSAGE_SCHEMA)
    sliced = scratch.keep(
        texts.mapInArrow(_iter_slices_with_ids, f"{texts.schema.toDDL()}, slice binary")
    )
    responses = empty_table(texts.sparkSession, message_schema)

    def apply_per_slice(fn: SliceProcessor, schema: StructType) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def process_slice(rows: pa.Table, slice_responses: pa.Table) -> pa.Table:
            lookups = [
                partial(_lookup_from_responses, slice_responses, table_id)
                for table_id in range(len(tables))
            ]
            results = fn([(pa.concat_batches(rows.to_batches()), lookups)])
            return pa.Table.from_batches(
                (batch.cast(arrow_schema) for batch in results), arrow_schema
            )

        return (
            sliced.groupBy("slice")
            .cogroup(responses.groupBy("slice"))
            .applyInArrow(process_slice, schema)
        )

    for request_fn in request_fns:
        requests = apply_per_slice(
            partial(_build_lookup_requests, request_fn, tables), message_schema
        )
        requests_by_shard = requests.repartition("table", "shard").sortWithinPartitions(
            "table", "shard"
        )
        new_responses = requests_by_shard.mapInArrow(
            partial(_serve_lookup_requests, tables), message_schema
        )
        responses = scratch.keep(new_responses).union(responses)
    return apply_per_slice(processor, StructType.fromDDL(output_schema))


def _iter_slices_with_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        yield rows.append_column("slice", pa.repeat(uuid.uuid4().bytes, len(rows)))


def _build_lookup_requests(
    question: LookupRequestFn, tables: Sequence[HashTable], slices
) -> Iterator[pa.RecordBatch]:
    for rows, lookups in slices:
        for table_id, hashes in question(rows, lookups).items():
            unique_hashes = np.unique(hashes)
            shards = tables[table_id].shard_of(unique_hashes)
            offsets = run_offsets(shards)
            yield pa.record_batch(
                {
                    "slice": pa.repeat(rows["slice"][0], len(offsets) - 1),
                    "table": np.full(len(offsets) - 1, table_id),
                    "shard": shards[offsets[:-1]],
                    "numbers": pa.ListArray.from_arrays(
                        offsets, unique_hashes.view(np.int64)
                    ),
                }
            )


def _serve_lookup_requests(
    tables: Sequence[HashTable], batches
) -> Iterator[pa.RecordBatch]:
    """Replace the hashes in each request with their rows of counts."""
    open_shard = lru_cache(1)(HashTable.open)
    for batch in batches:
        table_ids = batch["table"].to_numpy()
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(run_offsets(table_ids, shards)):
            table = tables[table_ids[start]]
            requests = batch["numbers"][start:stop]
            hashes = requests.flatten().to_numpy()
            offsets = requests.offsets.to_numpy()
            counts = table.search(
                open_shard(table, int(shards[start])), hashes.view(np.uint64)
            )
            responses = pa.ListArray.from_arrays(
                (offsets - offsets[0]) * table.width, counts.T.ravel().astype(np.int64)
            )
            yield batch[start:stop].drop_columns("numbers").append_column(
                "numbers", responses
            )


def _lookup_from_responses(
    answers: pa.Table, table: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the counts for `hashes`. Sorted by shard, responses align with the unique hashes."""
    responses = answers.filter(pc.equal(answers["table"], table)).sort_by("shard")
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return (
        pc.list_flatten(responses["numbers"])
        .to_numpy()
        .reshape(len(unique_hashes), -1)[inverse]
        .T
    )
