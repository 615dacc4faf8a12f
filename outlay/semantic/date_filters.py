"""Parse date filter values into date ranges aligned to the field's grain."""

from __future__ import annotations

import re
from calendar import monthrange
from datetime import date

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def resolve_date_range(value: object, grain: str) -> tuple[date, date]:
    """Return the inclusive date range for `value`, expanded to whole periods of `grain`.

    `value` is a date or denotes a day (2025-03-31), month (2025-03 or 202503), quarter (2025-Q1)
    or year (2025). Supported grains are 'date', 'week', 'month', 'quarter' and 'year'.
    """
    start_date, end_date = _parse_date_range(str(value))
    return (
        _get_period_bounds(start_date, grain)[0],
        _get_period_bounds(end_date, grain)[1],
    )


def _parse_date_range(text: str) -> tuple[date, date]:
    if re.fullmatch(r"\d{4}", text):
        return _get_period_bounds(date(int(text), 1, 1), "year")
    if match := re.fullmatch(r"(\d{4})-?Q([1-4])", text):
        return _get_period_bounds(date(int(match[1]), 3 * int(match[2]), 1), "quarter")
    if match := re.fullmatch(r"(\d{4})-?(\d\d)", text):
        return _get_period_bounds(date(int(match[1]), int(match[2]), 1), "month")
    return _get_period_bounds(date.fromisoformat(text.partition(" ")[0]), "date")


def _get_period_bounds(day: date, grain: str) -> tuple[date, date]:
    if grain == "date":
        return day, day
    if grain == "week":
        monday = day.toordinal() - day.weekday()
        return date.fromordinal(monday), date.fromordinal(
            min(monday + 6, date.max.toordinal())
        )
    start_month = day.month - (day.month - 1) % _MONTHS_PER_GRAIN[grain]
    end_month = start_month + _MONTHS_PER_GRAIN[grain] - 1
    return date(day.year, start_month, 1), date(
        day.year, end_month, monthrange(day.year, end_month)[1]
    )
