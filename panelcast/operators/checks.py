"""Checks that stop a job before it stores something wrong."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count_if,
    isnull,
    lit,
    pmod,
    shiftright,
    unix_date,
)

from panelcast.functions.values import known
from panelcast.panel import Panel
from panelcast.sources.scratch import checkpoint


class DataValidationError(ValueError):
    """The data breaks an assumption that the result depends on."""


def require_unique_days(rows: DataFrame, panel: Panel) -> None:
    """Refuse a panel with two rows for one series and date, whose lags would be arbitrary.

    Each stretch of 64 days of a series is folded into one bit per day on the map side, so little
    is shuffled. A stretch with more rows than bits repeats a day.
    """
    number = unix_date(panel.date)
    bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(number, lit(64)))
    stretches = rows.groupBy(*panel.keys, shiftright(number, 6)).agg(
        F.min(panel.date).alias("from"),
        F.max(panel.date).alias("to"),
        (F.count("*") > bit_count(bit_or(bit))).alias("_repeats"),
    )
    faulty = stretches.filter("_repeats").select(*panel.keys, "from", "to")
    if example := faulty.orderBy("from").first():
        found = ", ".join(f"{name} {value}" for name, value in example.asDict().items())
        raise DataValidationError(f"the panel repeats a day of a series: {found}")


def require_non_empty(rows: DataFrame, what: str) -> None:
    """Refuse an empty table."""
    if rows.isEmpty():
        raise DataValidationError(f"{what} is empty")


def require_non_null(rows: DataFrame, columns: Sequence[str]) -> None:
    """Refuse nulls in the columns. Those that the schema declares non-null cost nothing."""
    nullable = [name for name in columns if rows.schema[name].nullable]
    if nullable:
        nulls = rows.agg(
            *[count_if(isnull(name)).alias(name) for name in nullable]
        ).first()
        if found := {name: count for name, count in nulls.asDict().items() if count}:
            raise DataValidationError(f"model inputs hold nulls: {found}")


def checkpoint_and_validate_forecast(rows: DataFrame, column: str) -> DataFrame:
    """Compute a forecast once, and refuse it if a value is missing or negative.

    The faults are counted by the pass that checkpoints the rows, so the check costs no job of its
    own, and nothing has been published when it fails.
    """
    value, faults = known(column), Observation()
    counts = [
        count_if(value.isNull()).alias("missing"),
        count_if(value < 0).alias("negative"),
    ]
    computed = checkpoint(rows.observe(faults, *counts))
    if any(faults.get.values()):
        found = " and ".join(f"{count} {fault}" for fault, count in faults.get.items())
        raise DataValidationError(f"the forecast has {found} values")
    return computed
