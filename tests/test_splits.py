"""Tests for holdout splits, rolling folds and the union of history and future rows."""

import datetime as dt

import pytest

from panelcast import Panel
from panelcast.operators.splits import (
    build_rolling_folds,
    union_history_and_future,
    get_validation_rows,
)
from panelcast.plans.preparation import holdout_split
from panelcast.settings import BacktestSpec
from tests.support import column, day, make_panel, make_settings


def test_fold_dates():
    folds = build_rolling_folds(dt.date(2017, 8, 15), BacktestSpec())
    assert [f"{fold.train_end:%m-%d}" for fold in folds] == [
        "07-18",
        "07-25",
        "08-01",
        "08-08",
    ]
    assert [f"{fold.val_end:%m-%d}" for fold in folds] == [
        "07-25",
        "08-01",
        "08-08",
        "08-15",
    ]


def test_validation_sets_overlap_when_step_is_shorter_than_horizon(spark):
    folds = build_rolling_folds(day(9), BacktestSpec(splits=2, step=1, horizon=3))
    validation_df = get_validation_rows(
        make_panel(spark, {(1, "A"): range(10)}), "date", folds
    )
    assignments = sorted(validation_df.select("fold", "id").collect())
    assert assignments == [(1, 6), (1, 7), (1, 8), (2, 7), (2, 8), (2, 9)]


def test_future_row_replaces_history_row_with_same_date(spark):
    history_df = make_panel(spark, {(1, "A"): [5, 6, 7]})
    future_df = make_panel(spark, {(1, "A"): [0] * 4}).filter("id IN (1, 3)")
    combined_df = union_history_and_future(
        history_df, future_df, Panel(), origin=day(0)
    )
    assert column(combined_df, "sales") == [5, None, 7, None]
    assert column(combined_df, "is_future") == [False, True, False, True]


def test_holdout_split_writes_both_tables(spark, awkward_dir, tmp_path):
    split_df = holdout_split(spark, awkward_dir, make_settings(tmp_path))
    for role in ("train", "holdout"):
        stored_df = spark.read.parquet(str(tmp_path / f"{role}_rows"))
        assert column(stored_df, "id", "id") == column(
            split_df.filter(split_df.role == role), "id", "id"
        )
