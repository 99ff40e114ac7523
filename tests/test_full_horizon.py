"""Tests for the input features of the full-horizon models."""

import re

import pytest

from panelcast import Panel
from panelcast.models.full_horizon import AnchoredForecaster
from panelcast.operators.covariates import CovariateTables
from panelcast.operators.lookups import BROADCAST_LIMIT
from panelcast.operators.slices import LONG_HISTORY_ROWS, NUM_SLICES
from panelcast.settings import FeatureSpec
from tests.support import assert_same_rows, day, make_panel, session_conf


@pytest.fixture(scope="module")
def rows(spark):
    return make_panel(
        spark, {(1, "A"): [None if n == 14 else n for n in range(29)]}
    ).coalesce(1)


def get_forecast_inputs(df):
    history = df.filter(df.date <= day(27))
    future = df.filter(df.date > day(27))
    forecaster = AnchoredForecaster(
        history, day(27), Panel(), FeatureSpec(), CovariateTables()
    )
    return forecaster.predict({}, future)


def test_weekday_lags_do_not_shuffle_per_row_sales_history(spark, rows, capsys):
    with session_conf(spark, {BROADCAST_LIMIT: "-1"}):
        features_df = get_forecast_inputs(rows)
    features_df.explain("formatted")
    assert not re.search(r"\) Exchange\nInput .*\b_days#", capsys.readouterr().out)
    (row,), mean_sales = features_df.collect(), (sum(range(28)) - 14) / 27
    lags = [row[f"weekday_lag_{week}"] * row.scale for week in (1, 2, 3, 4)]
    assert lags == pytest.approx([21, mean_sales, 7, 0])


def test_rejects_duplicate_dates_in_series(rows):
    with pytest.raises(Exception, match="repeats a day"):
        get_forecast_inputs(rows.union(rows.filter("id = 3"))).collect()


def test_long_history_is_materialized_in_slices_with_same_result(spark):
    series = {
        (n % 2, f"F{n}"): [(n + 3) * d % 17 or None for d in range(70)]
        for n in range(9)
    }
    history = make_panel(spark, series).localCheckpoint()
    forecaster = AnchoredForecaster(
        history, day(69), Panel(), FeatureSpec(), CovariateTables()
    )
    with forecaster.training_rows() as training_df:
        expected = training_df.toArrow()
    with session_conf(
        spark, {LONG_HISTORY_ROWS: "0"}
    ), forecaster.training_rows() as training_df:
        assert_same_rows(training_df.toArrow(), expected)
        assert (
            len({file.rsplit("/", 1)[0] for file in training_df.inputFiles()})
            == NUM_SLICES
        )
