"""Time-based splits of a panel: holdouts, rolling folds, and history versus future."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelcast.functions.values import explode_variants
from panelcast.panel import Panel
from panelcast.settings import BacktestSpec

IS_FUTURE = "is_future"

_EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class Fold:
    """A fold that trains on rows up to ``train_end`` and validates on later rows up to ``val_end``."""

    fold: int
    train_end: dt.date
    val_end: dt.date


def get_date_range(df: DataFrame, date_col: str) -> tuple[dt.date, dt.date]:
    """Return the first and last date as Python values, so filters on them can be pushed down.

    Both default to the epoch for an empty DataFrame, where any date filter gives the same result.
    """
    first_date, last_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return first_date or _EPOCH, last_date or _EPOCH


def last_day(df: DataFrame, date_col: str) -> dt.date:
    """Return the latest date in the DataFrame."""
    return get_date_range(df, date_col)[1]


def get_holdout_cutoff(last_date: dt.date, holdout_days: int) -> dt.date:
    """Return the last training date for all series, ``holdout_days`` before ``last_date``."""
    return last_date - dt.timedelta(days=holdout_days)


def split_at_cutoff(
    df: DataFrame, date_col: str, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split the DataFrame into rows on or before the cutoff and rows after it."""
    return df.filter(col(date_col) <= cutoff), df.filter(col(date_col) > cutoff)


def get_holdout_role(date_col: str, cutoff: dt.date) -> Column:
    """Return a column that is 'train' on or before the cutoff and 'holdout' otherwise."""
    return when(col(date_col) <= cutoff, "train").otherwise("holdout")


def build_rolling_folds(last_date: dt.date, spec: BacktestSpec) -> list[Fold]:
    """Build expanding-window folds, oldest first, with the final fold ending on ``last_date``."""
    folds = []
    for fold_number in range(1, spec.splits + 1):
        val_end = last_date - dt.timedelta(days=spec.step * (spec.splits - fold_number))
        folds.append(
            Fold(fold_number, val_end - dt.timedelta(days=spec.horizon), val_end)
        )
    return folds


def assign_folds(df: DataFrame, date_col: str, folds: Sequence[Fold]) -> DataFrame:
    """Return each row once per fold that uses it, with ``role`` set to 'train' or 'validation'."""
    role = when(col(date_col) <= col("train_end"), "train").otherwise("validation")
    exploded_df = df.select(explode_variants(map(asdict, folds)), "*")
    return exploded_df.filter(col(date_col) <= col("val_end")).withColumn("role", role)


def get_validation_rows(
    df: DataFrame, date_col: str, folds: Sequence[Fold]
) -> DataFrame:
    """Return each row once per fold whose validation period contains it."""
    recent_df = df.filter(col(date_col) > folds[0].train_end)
    return (
        assign_folds(recent_df, date_col, folds)
        .filter(col("role") == "validation")
        .drop("role")
    )


def get_forecast_origin(df: DataFrame, date_col: str) -> dt.date:
    """Return the day before the earliest date. For future rows, this is the forecast origin."""
    return get_date_range(df, date_col)[0] - dt.timedelta(days=1)


def drop_overlapping_history(
    history_df: DataFrame, future_df: DataFrame, panel: Panel, origin: dt.date
) -> DataFrame:
    """Drop history rows that have the same row key as a future row.

    Only rows after the forecast origin can overlap, so the rest skip the anti-join and its shuffle.
    Usually there are no such rows, which file statistics make cheap to check.
    """
    past_df, overlapping_df = split_at_cutoff(history_df, panel.date, origin)
    if overlapping_df.count() == 0:
        return history_df
    unmatched_df = overlapping_df.join(
        future_df.select(*panel.row_key), panel.row_key, "left_anti"
    )
    return past_df.unionByName(unmatched_df)


def union_history_and_future(
    history_df: DataFrame, future_df: DataFrame, panel: Panel, origin: dt.date
) -> DataFrame:
    """Union history and future rows so that windows can span both.

    Future rows have ``is_future`` set to true and a null target, and replace history rows with the
    same series and date.
    """
    flagged_history_df = drop_overlapping_history(
        history_df, future_df, panel, origin
    ).withColumn(IS_FUTURE, lit(False))
    flagged_future_df = future_df.drop(panel.target).withColumn(IS_FUTURE, lit(True))
    return flagged_history_df.unionByName(flagged_future_df, allowMissingColumns=True)
