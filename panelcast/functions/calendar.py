"""Calendar features derived from a date column, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    last_day,
    month,
    weekday,
    weekofyear,
    year,
)

from panelcast.functions.values import to_indicator

FRIDAY, SATURDAY = 4, 5


def calendar_fields(date: str, extras: bool = True) -> dict[str, Column]:
    """Return weekday (Monday=0), day, ISO week, month and year. ``extras`` adds three 0/1 flags."""
    fields = {
        "dow": weekday(date),
        "dom": dayofmonth(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
    }
    if extras:
        fields |= {
            "is_weekend": to_indicator(weekday(date) >= SATURDAY),
            "is_month_start": to_indicator(dayofmonth(date) == 1),
            "is_month_end": to_indicator(col(date) == last_day(date)),
        }
    return fields


def is_friday_month_end(date: str) -> Column:
    """Return 1 if the date is a Friday and the last day of the month (a common payday), else 0."""
    return to_indicator((weekday(date) == FRIDAY) & (col(date) == last_day(date)))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))
