"""Semantic layer queries: join, filter and aggregate dashboard data using shared definitions."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode_outer,
    struct,
    to_json,
    xxhash64,
)

from outlay.operators.frames import union_all
from outlay.operators.joins import lookup, require_unique
from outlay.operators.ordered import sort_order, with_running_totals
from outlay.plans.warehouse import Warehouse
from outlay.semantic.date_filters import resolve_date_range
from outlay.semantic.fields import (
    Aggregate,
    Dimension,
    Explore,
    Measure,
    build_grain_expressions,
    build_conditional_expr,
)
from outlay.semantic.model import EXPLORES
from outlay.sources.scratch import materialize
from outlay.sources.store import MONTH_COLUMN

ROLLED_UP = "rolled_up"
SORT_POSITION = "sort_position"

Tables = Warehouse | Mapping[str, DataFrame]
Grouping = tuple[str, ...]

# SQL templates that merge the partial results of each aggregate function.
_MERGE_EXPRESSIONS = {
    "count": "coalesce(sum({column}), 0)",
    "sum": "cast(sum({column}) AS {type})",
    "max": "max({column})",
    "distinct": "count(DISTINCT {column})",
}


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from `low` to `high`; None leaves that end unbounded."""

    low: object = None
    high: object = None


@dataclass(frozen=True)
class Request:
    """A query that groups by `dimensions`, or returns unaggregated rows if it has no `measures`.

    filters: maps a dimension or measure to a value, None, a list of those, or a `Between`. Date
        fields accept dates and periods such as 2025, '2025-Q1' and '2025-03', and match every day,
        week or longer period that overlaps them.
    groupings: grouping sets (subsets of the dimensions) for subtotals. Adds a `rolled_up` bitmask
        with a bit set for each omitted dimension; the first dimension is the most significant bit.
    sort: requested dimensions and measures to order by, each as `name` or `name:desc`.
        Nulls come last, and the other columns break ties.
    numbered: add `sort_position`, the 1-based row number in that order.
    """

    explore: str
    dimensions: Sequence[str] = ()
    measures: Sequence[str] = ()
    filters: Mapping[str, object] = field(default_factory=dict)
    groupings: Sequence[Sequence[str]] = ()
    sort: Sequence[str] = ()
    numbered: bool = False


def answer(tables: Tables, request: Request) -> DataFrame:
    """Evaluate `request` against `tables`, usually a warehouse.

    A duplicate join key in a dimension table fails the query instead of causing fan-out.
    """
    df = _build_unsorted_query(tables, _validate_request(request), request)
    sort_columns = sort_order(request.sort, df.columns)
    if request.numbered:
        df = with_running_totals(
            materialize(df), [], sort_columns, {SORT_POSITION: lit(1)}
        )
    return df.orderBy(*sort_columns) if request.sort or request.numbered else df


def query_dashboard(tables: Tables, tiles: Mapping[str, Request]) -> DataFrame:
    """Union the results of several requests, with one row per tile, group (as JSON) and measure.

    Counts and monetary amounts also populate `exact_value`. A tile without measures yields one row
    per result row, and sorted tiles populate `sort_position`.
    """

    def build_measure_struct(measure: str | None, dtype: str) -> str:
        value_sql = measure or "NULL"
        return f"""struct(string({repr(measure) if measure else "NULL"}) AS measure,
            double({value_sql}) AS value,
            cast({"NULL" if dtype == "double" else value_sql} AS decimal(38,4)) AS exact_value)"""

    def query_tile(tile: str, request: Request) -> DataFrame:
        df = answer(
            tables, replace(request, numbered=bool(request.sort or request.numbered))
        )
        dtypes = dict(df.dtypes)
        group_keys = [
            name for name in dtypes if name not in (*request.measures, SORT_POSITION)
        ]
        structs = [
            build_measure_struct(name, dtypes[name]) for name in request.measures
        ] or [build_measure_struct(None, "double")]
        position_sql = SORT_POSITION if SORT_POSITION in dtypes else "bigint(NULL)"
        return df.select(
            lit(tile).alias("tile"),
            lit(request.explore).alias("explore"),
            to_json(struct(*group_keys), {"ignoreNullFields": "false"}).alias(
                "dimensions"
            ),
            F.expr(f"inline(array({', '.join(structs)}))"),
            F.expr(position_sql).alias(SORT_POSITION),
        )

    return union_all(query_tile(tile, request) for tile, request in tiles.items())


def _build_unsorted_query(
    tables: Tables, explore: Explore, request: Request
) -> DataFrame:
    filters = {
        name: _normalize_filter_values(filter_spec, explore.dimensions.get(name))
        for name, filter_spec in request.filters.items()
    }
    date_columns = (date_column for _, date_column in _group_by_date_dimension(request))
    required_fields = {
        *request.dimensions,
        *request.measures,
        *request.filters,
        *date_columns,
    }
    dimensions = {
        name: value
        for name, value in explore.dimensions.items()
        if name in required_fields
    }
    measures = {
        name: value
        for name, value in explore.measures.items()
        if name in required_fields
    }
    aggregates = dict.fromkeys(
        agg for measure in measures.values() for agg in _iter_aggregates(measure)
    )
    aliases = {agg: f"part_{index}" for index, agg in enumerate(aggregates)}
    inputs = dimensions | {alias: agg for agg, alias in aliases.items()}

    read_table = (
        tables.with_partitions if isinstance(tables, Warehouse) else tables.__getitem__
    )
    df = _prune_month_partitions(read_table(request.explore), explore, filters)
    for table, join_key in explore.joins.items():
        if any(definition.via == table for definition in inputs.values()):
            dim_df = require_unique(tables[table], join_key, table)
            df = lookup(
                df, dim_df.select(join_key, struct("*").alias(table)), [join_key]
            )
    df = df.selectExpr(
        *(f"{definition.sql} AS {name}" for name, definition in inputs.items())
    )
    df = _apply_filters(df, filters, dimensions)
    if not measures:
        return df.select(*request.dimensions)

    aggregated_df = _aggregate_measures(df, request, aliases).selectExpr(
        "*",
        *(
            f"{_render_measure_sql(measure, aliases)} AS {name}"
            for name, measure in measures.items()
        ),
    )
    rollup_columns = [ROLLED_UP] if request.groupings else []
    return _apply_filters(aggregated_df, filters, measures).select(
        *rollup_columns, *request.dimensions, *request.measures
    )


def _validate_request(request: Request) -> Explore:
    def validate_names(
        kind: str, names: Collection[str], allowed: Collection[str]
    ) -> None:
        if unknown := [name for name in names if name not in allowed]:
            raise ValueError(
                f"Unknown {kind} {unknown}; choose from {', '.join(allowed)}."
            )

    validate_names("explore", [request.explore], EXPLORES)
    explore = EXPLORES[request.explore]
    validate_names("dimension", request.dimensions, explore.dimensions)
    validate_names("measure", request.measures, explore.measures)
    validate_names(
        "filter field", request.filters, [*explore.dimensions, *explore.measures]
    )
    sort_fields = [key.removesuffix(":desc") for key in request.sort]
    validate_names("sort field", sort_fields, [*request.dimensions, *request.measures])
    for grouping in request.groupings:
        validate_names("grouping dimension", grouping, request.dimensions)
    if not request.measures and (request.groupings or not request.dimensions):
        raise ValueError(
            "Ask for at least one measure, or for dimensions without groupings."
        )
    return explore


def _iter_aggregates(measure: Measure) -> Iterator[Aggregate]:
    if isinstance(measure, Aggregate):
        yield measure
    else:
        for operand in measure.operands:
            yield from _iter_aggregates(operand)


def _render_measure_sql(measure: Measure, aliases: Mapping[Aggregate, str]) -> str:
    if isinstance(measure, Aggregate):
        return aliases[measure]
    operands = (_render_measure_sql(operand, aliases) for operand in measure.operands)
    return f"({measure.template.format(*operands)})"


def _aggregate_measures(
    df: DataFrame, request: Request, aliases: Mapping[Aggregate, str]
) -> DataFrame:
    """Aggregate in two phases, so subtotals and distinct counts expand groups, not input rows."""
    distinct_columns = [
        alias for agg, alias in aliases.items() if agg.function == "distinct"
    ]
    if distinct_columns and request.groupings:
        df = materialize(df)
        additive_aliases = {
            agg: alias
            for agg, alias in aliases.items()
            if alias not in distinct_columns
        }
        return _with_distinct_counts(
            _aggregate_measures(df, request, additive_aliases),
            df,
            request,
            distinct_columns,
        )
    partial_aggs = [
        F.expr(f"{agg.function}({alias}) AS {alias}")
        for agg, alias in aliases.items()
        if alias not in distinct_columns
    ]
    group_keys = [*request.dimensions, *distinct_columns]
    partial_df = (
        df.groupBy(*group_keys).agg(*partial_aggs)
        if partial_aggs
        else df.select(*group_keys).distinct()
    )
    dtypes = dict(partial_df.dtypes)
    final_aggs = [
        F.expr(
            _MERGE_EXPRESSIONS[agg.function].format(column=alias, type=dtypes[alias])
        ).alias(alias)
        for agg, alias in aliases.items()
    ]
    if not request.groupings:
        return partial_df.groupBy(*request.dimensions).agg(*final_aggs)
    grouped = partial_df.groupingSets(
        list(map(list, request.groupings)), *request.dimensions
    )
    return grouped.agg(F.grouping_id().cast("int").alias(ROLLED_UP), *final_aggs)


def _with_distinct_counts(
    subtotals_df: DataFrame,
    df: DataFrame,
    request: Request,
    distinct_columns: Sequence[str],
) -> DataFrame:
    """Add distinct counts, using one pass per grouping set over only the columns it needs.

    In a single pass, a task would hold every value once per grouping set, plus all other measures.
    Grouping sets share a pass only if they differ solely in the grain of one date.
    """
    names = request.dimensions
    dtypes = {column.name: column.dataType for column in df.schema}
    dimensions = EXPLORES[request.explore].dimensions

    def get_grouping_id(grouping: Collection[str]) -> int:
        return sum(
            2**bit for bit, name in enumerate(reversed(names)) if name not in grouping
        )

    def with_join_key(counts_df: DataFrame, grouping_id: Column) -> DataFrame:
        existing_columns = counts_df.columns
        null_columns = {
            name: lit(None).cast(dtypes[name])
            for name in names
            if name not in existing_columns
        }
        return counts_df.withColumns({ROLLED_UP: grouping_id, **null_columns}).select(
            join_key, *distinct_columns
        )

    # A struct key makes the join null-safe, because null struct fields compare as equal.
    join_key = struct(ROLLED_UP, *names).alias("_group")
    count_dfs, remaining_groupings = [], _get_grouping_sets(request)
    for (other_dimensions, date_column), date_groupings in _group_by_date_dimension(
        request
    ).items():
        grains = {
            date_field: dimensions[date_field].grain for date_field in date_groupings
        }
        counts_df = _count_distinct_per_grain(
            df, other_dimensions, date_column, grains, distinct_columns
        )
        count_dfs.append(
            with_join_key(
                counts_df,
                get(lit(list(map(get_grouping_id, date_groupings.values()))), "_grain"),
            )
        )
        remaining_groupings = [
            grouping
            for grouping in remaining_groupings
            if grouping not in date_groupings.values()
        ]
    for grouping in remaining_groupings:
        counts_df = df.groupBy(*grouping).agg(
            *(count_distinct(c).alias(c) for c in distinct_columns)
        )
        count_dfs.append(with_join_key(counts_df, lit(get_grouping_id(grouping))))
    return (
        subtotals_df.select("*", join_key)
        .join(union_all(count_dfs), "_group")
        .drop("_group")
    )


def _get_grouping_sets(request: Request) -> list[Grouping]:
    """Return the deduplicated grouping sets, each with its dimensions in request order."""
    names = request.dimensions
    return sorted(
        {
            tuple(name for name in names if name in grouping)
            for grouping in request.groupings
        }
    )


def _group_by_date_dimension(
    request: Request,
) -> dict[tuple[Grouping, str], dict[str, Grouping]]:
    """Find the grouping sets that differ only in the grain of one date.

    The result is keyed by (other dimensions, base date column), then by each grain's date field.
    """
    dimensions = EXPLORES[request.explore].dimensions
    groupings_by_date = {}
    for grouping in _get_grouping_sets(request):
        date_fields = [name for name in grouping if dimensions[name].day]
        if len(date_fields) == 1:
            other_dimensions = tuple(
                name for name in grouping if name not in date_fields
            )
            groupings_by_date.setdefault(
                (other_dimensions, dimensions[date_fields[0]].day), {}
            )[date_fields[0]] = grouping
    return {
        key: groupings
        for key, groupings in groupings_by_date.items()
        if len(groupings) > 1
    }


def _count_distinct_per_grain(
    df: DataFrame,
    group_keys: Grouping,
    date_column: str,
    grains: Mapping[str, str],
    distinct_columns: Sequence[str],
) -> DataFrame:
    """Count distinct values by `group_keys` and each field in `grains`, indexed by `_grain`.

    Each value is shuffled once with its set of dates, whose size is bounded by the date range
    regardless of row count. A value is counted only on its first date in each period, so the daily
    counts can be summed to any grain.
    """
    period_exprs = build_grain_expressions("_day")
    prev_period_exprs = build_grain_expressions("get(_days, _at - 1)")
    is_first_in_period = {
        grain: f"{period_exprs[grain]} IS DISTINCT FROM {prev_period_exprs[grain]}"
        for grain in period_exprs
    }
    # Month numbers repeat every year, so comparing with the previous date is not enough.
    is_first_in_period["month_num"] = "array_position(_months, _months[_at]) = _at + 1"
    # collect_set drops nulls, but rows with a null date form a group too.
    null_date_sql = f"IF(any({date_column} IS NULL), array(NULL), array())"
    date_set = F.expr(
        f"concat(sort_array(collect_set({date_column})), {null_date_sql}) AS _days"
    )

    def compute_daily_counts(column: str) -> DataFrame:
        # Spark sorts rows for collect_set; a leading hash key avoids most string comparisons.
        date_sets_df = df.groupBy(
            xxhash64(*group_keys, column), *group_keys, column
        ).agg(date_set)
        date_sets_df = date_sets_df.selectExpr(
            *group_keys, column, "_days", "transform(_days, d -> month(d)) _months"
        )
        first_seen_exprs = (
            build_conditional_expr(
                f"_day IS NULL OR {is_first_in_period[grain]}", column
            )
            for grain in grains.values()
        )
        return (
            date_sets_df.select("*", posexplode_outer("_days").alias("_at", "_day"))
            .groupBy(*group_keys, "_day")
            .agg(
                array(*(count(F.expr(expr)) for expr in first_seen_exprs)).alias(
                    "_counts"
                )
            )
            .select(
                *group_keys, "_day", posexplode_outer("_counts").alias("_grain", column)
            )
        )

    daily_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(compute_daily_counts, distinct_columns),
    )
    period_columns = (
        F.expr(build_conditional_expr(f"_grain = {index}", period_exprs[grain])).alias(
            name
        )
        for index, (name, grain) in enumerate(grains.items())
    )
    return daily_df.groupBy(*group_keys, "_grain", *period_columns).agg(
        *(F.sum(c).alias(c) for c in distinct_columns)
    )


def _normalize_filter_values(filter_spec: object, dimension: Dimension | None) -> list:
    """Return a filter's values as a list, expanding non-null dates to ranges of whole periods."""
    values = (
        list(filter_spec)
        if isinstance(filter_spec, (list, tuple, set))
        else [filter_spec]
    )
    if dimension is None or dimension.grain in (None, "month_num"):
        return values

    def to_date_range(value: object) -> Between:
        low, high = (
            (value.low, value.high) if isinstance(value, Between) else (value, value)
        )
        return Between(
            None if low is None else resolve_date_range(low, dimension.grain)[0],
            None if high is None else resolve_date_range(high, dimension.grain)[1],
        )

    return [None if value is None else to_date_range(value) for value in values]


def _apply_filters(
    df: DataFrame, filters: Mapping[str, list], fields: Collection[str]
) -> DataFrame:
    for name in fields:
        if name in filters:
            df = df.filter(_build_filter_condition(col(name), filters[name]))
    return df


def _build_filter_condition(column: Column, values: Collection) -> Column:
    def in_range(bounds: Between) -> Column:
        lower_condition = lit(True) if bounds.low is None else column >= bounds.low
        return (
            lower_condition
            if bounds.high is None
            else lower_condition & (column <= bounds.high)
        )

    ranges = [value for value in values if isinstance(value, Between)]
    in_list = column.isin([value for value in values if value not in (None, *ranges)])
    return reduce(
        or_,
        map(in_range, ranges),
        in_list | column.isNull() if None in values else in_list,
    )


def _prune_month_partitions(
    df: DataFrame, explore: Explore, filters: Mapping[str, list]
) -> DataFrame:
    """Apply each filter on the table's date to `periodo` as well, to enable partition pruning."""
    for name, values in filters.items():
        dimension = explore.dimensions.get(name)
        if not (dimension and dimension.sets_month and MONTH_COLUMN in df.columns):
            continue
        if dimension.grain == "month_num":
            df = df.filter(_build_filter_condition(col(MONTH_COLUMN) % 100, values))
        else:
            df = df.filter(
                _build_filter_condition(
                    col(MONTH_COLUMN), dict.fromkeys(map(_to_period_range, values))
                )
            )
    return df


def _to_period_range(days: Between | None) -> Between | None:
    return days and Between(
        *(day and day.year * 100 + day.month for day in (days.low, days.high))
    )
