"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.sources.schemas import SCHEMAS
from outlay.sql_statements import SqlStatements

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a source table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(
            rows, SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
        )
    )


def write_sources(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table as Parquet; those missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


class ReferenceDatabase:
    """DuckDB database over the source tables that materializes the reference SQL on demand."""

    def __init__(self, data_dir: str):
        self._statements = SqlStatements()
        self._db = duckdb.connect()
        for table in SCHEMAS:
            self._db.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def __getitem__(self, name: str) -> duckdb.DuckDBPyRelation:
        if name in self._statements:
            for step in (*self._statements.prerequisites(name), name):
                query = self._statements.text(step)
                self._db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self._db.sql(f"FROM {name}")

    def sql(self, query: str, *dependencies: str) -> duckdb.DuckDBPyRelation:
        for name in dependencies:
            self[name]
        return self._db.sql(query)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((_plain(row) for row in df.collect()), key=_sort_key)


def assert_matches(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.dtypes == get_spark_types(expected)
    assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, tolerating floating-point error from summation order."""
    got, wanted = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got_row, wanted_row in zip(got, wanted):
        assert _is_close(
            got_row, wanted_row
        ), f"\n   got {got_row}\nwanted {wanted_row}"
    assert len(got) == len(wanted), f"got {len(got)} rows, wanted {len(wanted)}"


def get_spark_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    return list(zip(relation.columns, map(_to_spark_type, relation.types)))


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.child)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(dtype)}' for name, dtype in kind.children)}>"
    name = str(kind).lower()
    return _SPARK_TYPE_NAMES.get(name, name)


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        # Spark returns timestamps as naive datetimes in the local time zone.
        return value.astimezone().replace(tzinfo=None)
    if isinstance(value, dict):
        value = tuple(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_floats),
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


def greedy_cover_size(memberships: Iterable[tuple]) -> int:
    """Return the size of the sequential greedy set cover of (set, element) `memberships`."""
    sets = defaultdict(set)
    for set_id, element in memberships:
        sets[set_id].add(element)
    heap = sorted((-len(elements), set_id) for set_id, elements in sets.items())
    covered, cover_size = set(), 0
    while heap:
        neg_cached_gain, set_id = heapq.heappop(heap)
        gain = len(sets[set_id] - covered)
        if gain == -neg_cached_gain:
            covered |= sets[set_id]
            cover_size += 1
        elif gain:
            heapq.heappush(heap, (-gain, set_id))
    return cover_size
