"""Building blocks for metric definitions. Expressions are Spark SQL.

An expression references a joined dimension table as `<table>.<column>` and declares it in `via`,
so that a request joins only the tables it uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dimension:
    """A field to group or filter by.

    Date dimensions have a `grain`, and `day` names the underlying date field. `sets_month` marks
    dimensions based on the date that `periodo` is derived from.
    """

    sql: str
    via: str | None = None
    grain: str | None = None
    sets_month: bool = False
    day: str | None = None


@dataclass(frozen=True)
class Aggregate:
    """The `count`, `sum`, `max` or `distinct` count of an expression; all ignore nulls."""

    function: str
    sql: str = "1"
    via: str | None = None


@dataclass(frozen=True)
class Formula:
    """A derived measure whose template references its operands as `{0}`, `{1}` and so on."""

    template: str
    operands: tuple[Measure, ...]


Measure = Aggregate | Formula


@dataclass(frozen=True)
class Explore:
    """The fields of one table. `joins` maps each many-to-one dimension table to its join key."""

    dimensions: Mapping[str, Dimension]
    measures: Mapping[str, Measure]
    joins: Mapping[str, str] = field(default_factory=dict)


def columns(*names: str, via: str | None = None) -> dict[str, Dimension]:
    """Create dimensions from columns of the explore's base table or the joined table `via`."""
    return {name: Dimension(f"{via}.{name}" if via else name, via) for name in names}


def build_date_dimensions(
    prefix: str, date_sql: str, via: str | None = None
) -> dict[str, Dimension]:
    """Build a dimension per date grain: the period start (Monday for weeks) or the month number.

    A date on the explore's base table must be the one that the table is partitioned by.
    """
    return {
        f"{prefix}_{grain}": Dimension(
            sql, via, grain, sets_month=via is None, day=f"{prefix}_date"
        )
        for grain, sql in build_grain_expressions(date_sql).items()
    }


def build_grain_expressions(date_sql: str) -> dict[str, str]:
    """Return the SQL expression for each grain of a date."""
    trunc_exprs = {
        grain: f"trunc({date_sql}, '{grain}')"
        for grain in ("week", "month", "quarter", "year")
    }
    return {"date": date_sql, **trunc_exprs, "month_num": f"month({date_sql})"}


def safe_divide(numerator: Measure, denominator: Measure) -> Formula:
    return Formula("try_divide(double({0}), {1})", (numerator, denominator))


def average(sql: str) -> Formula:
    return safe_divide(Aggregate("sum", sql), Aggregate("count", sql))


def build_conditional_expr(condition: str, sql: str = "1") -> str:
    """Build an expression for conditional aggregation: `sql` if `condition` is true, else NULL."""
    return f"IF({condition}, {sql}, NULL)"
