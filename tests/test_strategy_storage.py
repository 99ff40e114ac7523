"""Tests for the slicing that limits how much data a forecast strategy backtest holds at once."""

import pytest

from panelcast import Panel
from panelcast.models.multi_step import recursive_forecast
from panelcast.models.presets import BoostingParams
from panelcast.operators.slices import LONG_HISTORY_ROWS
from panelcast.operators.splits import split_at_cutoff, union_history_and_future
from tests.support import assert_same_rows, day, make_panel, session_conf


def test_slicing_does_not_change_recursive_forecast(spark):
    df = make_panel(
        spark, {(n, "A"): [n * n + d % 5 for d in range(14)] for n in range(6)}
    )
    combined_df = union_history_and_future(
        *split_at_cutoff(df.localCheckpoint(), "date", day(11)), Panel(), day(11)
    )
    params = BoostingParams(n_estimators=1, max_depth=2, learning_rate=0.1)
    expected = recursive_forecast(combined_df, Panel(), day(11), params).toArrow()
    with session_conf(spark, {LONG_HISTORY_ROWS: "0"}):
        assert_same_rows(
            recursive_forecast(combined_df, Panel(), day(11), params).toArrow(),
            expected,
        )
