"""Tests that a large fit scans its input three times: row count, split thresholds and binning."""

import pytest
from pyspark.sql.functions import udf
from panelcast.models.fitting import FIT_CACHE_BYTES, fit_model
from panelcast.models.presets import BoostingParams
from tests.support import make_panel, session_conf

STUMP_PARAMS = BoostingParams(n_estimators=1, max_depth=1, learning_rate=0.1)


@pytest.fixture
def watched(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    df = make_panel(spark, {(1, "A"): range(20), (1, "B"): range(10)}).coalesce(1)
    with session_conf(spark, {FIT_CACHE_BYTES: "0"}):
        yield df.filter(count_row_udf()), rows_read


def test_fit_scans_input_three_times(watched):
    df, rows_read = watched
    assert fit_model(df, ["family", "id"], "sales", STUMP_PARAMS).n_train == 30
    assert rows_read.value == 3 * 30
