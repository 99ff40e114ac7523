"""Tests that processing a long history in slices does not change the results."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelcast import Panel
from panelcast.models import multi_step
from panelcast.models.presets import BoostingParams
from panelcast.operators import slices
from panelcast.operators.splits import split_at_cutoff
from panelcast.sources.scratch import staged_parts
from tests.support import assert_same_rows, day, make_panel, session_conf

LONG_HISTORY_CONF = {slices.LONG_HISTORY_ROWS: "0"}
BOOSTING_PARAMS = BoostingParams(n_estimators=1, max_depth=2, learning_rate=0.1)


@pytest.fixture(scope="module")
def rows(spark):
    sales = np.random.default_rng(3).poisson(30, (24, 20))
    series = {(n % 3 or None, f"F{n}"): values + n for n, values in enumerate(sales)}
    return make_panel(spark, series).coalesce(2).localCheckpoint()


def test_each_series_is_assigned_to_exactly_one_slice(spark, rows):
    with session_conf(spark, LONG_HISTORY_CONF):
        parts = slices.split_by_series(rows, Panel.keys, rows.count())
    with staged_parts(
        [part.withColumn("part", lit(n)) for n, part in enumerate(parts)]
    ) as staged_df:
        assert_same_rows(staged_df.drop("part").toArrow(), rows.toArrow())
        assert staged_df.select(*Panel.keys, "part").distinct().count() == 24
        assert staged_df.select("part").distinct().count() == slices.NUM_SLICES


def test_direct_fit_partition_count_scales_with_row_count(spark, rows, monkeypatch):
    history_df, future_df = split_at_cutoff(rows, "date", day(17))
    forecaster = multi_step.DirectForecaster(history_df, None, Panel(), 2)
    expected = forecaster.forecast(forecaster.fit(BOOSTING_PARAMS), future_df).toArrow()
    monkeypatch.setattr(slices, "TASK_ROWS", 9)
    monkeypatch.setattr(multi_step, "staged_parts", Mock(wraps=staged_parts))
    with session_conf(spark, LONG_HISTORY_CONF):
        assert_same_rows(
            forecaster.forecast(forecaster.fit(BOOSTING_PARAMS), future_df).toArrow(),
            expected,
        )
    (parts,) = multi_step.staged_parts.call_args.args
    assert sum(part.rdd.getNumPartitions() for part in parts) >= history_df.count() / 9
