"""Covariate tables: oil prices, store transactions and the holiday calendar.

Covariate tables may contain duplicates. Each is deduplicated on its join key first, so a join
never adds rows to the panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, last, lit, when

from panelcast.functions.values import to_indicator, known
from panelcast.operators.gaps import interpolate
from panelcast.operators.lookups import join_by_date, join_lookup
from panelcast.panel import Panel
from panelcast.sources.tables import OIL_PRICE_COLUMN, TRANSACTIONS_COLUMN

HOLIDAY_FLAG_OFFSETS = {"is_holiday": 0}


@dataclass(frozen=True)
class CovariateTables:
    """Optional covariate tables. Features that depend on a missing table are skipped."""

    oil: DataFrame | None = None
    holidays: DataFrame | None = None
    transactions: DataFrame | None = None


def interpolate_oil_prices(oil: DataFrame, date_col: str) -> DataFrame:
    """Return one price per date in ``oil``, with missing prices interpolated; see ``interpolate``.

    The window is unpartitioned because the prices form a single short series. Interpolation reads
    future prices; use ``build_as_of_lookup`` to avoid look-ahead.
    """
    prices = oil.groupBy(date_col).agg(
        F.max(known(OIL_PRICE_COLUMN)).alias(OIL_PRICE_COLUMN)
    )
    return interpolate(prices, Window.orderBy(date_col), OIL_PRICE_COLUMN)


def add_oil_price(df: DataFrame, oil: DataFrame, date_col: str) -> DataFrame:
    """Add the interpolated oil price for each row's date; null for dates not in ``oil``."""
    return join_by_date(
        df, interpolate_oil_prices(oil, date_col).drop("fill"), date_col
    )


def get_daily_store_transactions(transactions: DataFrame, panel: Panel) -> DataFrame:
    """Deduplicate transaction counts by store and date, keeping the maximum."""
    by_store_date = transactions.groupBy(panel.store, panel.date)
    return by_store_date.agg(F.max(TRANSACTIONS_COLUMN).alias(TRANSACTIONS_COLUMN))


def add_transactions(df: DataFrame, transactions: DataFrame, panel: Panel) -> DataFrame:
    """Add the transaction count for each row's store and date, or 0 if missing."""
    counts = get_daily_store_transactions(transactions, panel)
    return join_lookup(df, counts, [panel.store, panel.date]).fillna(
        0, TRANSACTIONS_COLUMN
    )


def build_holiday_offsets(
    offsets: Iterable[int], swap_pre_post: bool = False
) -> dict[str, int]:
    """Map pre- and post-holiday flag names to their signed day offsets from the holiday.

    'Pre' means before the holiday and 'post' after; ``swap_pre_post`` reverses this.
    """
    flag_offsets = {}
    for offset in offsets:
        flag_offsets[f"is_preholiday_{offset}"] = offset if swap_pre_post else -offset
        flag_offsets[f"is_postholiday_{offset}"] = -offset if swap_pre_post else offset
    return flag_offsets


def add_holiday_flags(
    df: DataFrame,
    holidays: DataFrame | None,
    date_col: str,
    flag_offsets: Mapping[str, int] = HOLIDAY_FLAG_OFFSETS,
) -> DataFrame:
    """Add a column per flag: 1 if the row's date is a holiday plus the flag's offset, else 0."""
    if holidays is None or not flag_offsets:
        return df.withColumns({name: lit(0) for name in flag_offsets})
    offset = col("_distance")
    flags = (
        holidays.select(
            date_col, explode(lit(list(flag_offsets.values()))).alias("_distance")
        )
        .groupBy(date_add(date_col, offset).alias(date_col))
        .agg(
            *[
                F.max(to_indicator(offset == days)).alias(name)
                for name, days in flag_offsets.items()
            ]
        )
    )
    return join_by_date(df, flags, date_col).fillna(0, list(flag_offsets))


def build_as_of_lookup(
    df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    value_date_col: str,
) -> DataFrame:
    """Build the lookup table for an as-of join to ``df`` on the keys and date.

    For each distinct key and date in ``df``, it holds the key's latest non-null ``value_col`` from a
    strictly earlier date, and that date as ``value_date_col``. Both sides are first deduplicated by
    key and date, so window partition size is bounded by the number of dates.
    """
    query_df = df.select(*keys, date_col, lit(True).alias("_asked"))
    daily_df = (
        query_df.unionByName(
            source_df.select(*keys, date_col, value_col), allowMissingColumns=True
        )
        .groupBy(*keys, date_col)
        .agg(F.max("_asked").alias("_asked"), F.max(value_col).alias(value_col))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_date = when(col(value_col).isNotNull(), col(date_col))
    as_of_columns = {
        value_date_col: last(value_date, ignorenulls=True).over(preceding_window),
        value_col: last(value_col, ignorenulls=True).over(preceding_window),
    }
    return (
        daily_df.withColumns(as_of_columns)
        .filter("_asked")
        .select(*keys, date_col, value_date_col, value_col)
    )
