"""Tests for panel features when the daily tables are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import col, date_sub, spark_partition_id, when

from panelcast.operators import groups
from panelcast.operators.features import build_features
from panelcast.operators.lookups import BROADCAST_LIMIT
from panelcast.settings import FeatureSpec
from tests.support import assert_same_rows, make_panel, session_conf

SPEC = FeatureSpec(lags=(1,), rolling_windows=(7,), group_aggregates=())
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rows(spark):
    series = {(1, f"F{n}"): [n * day % 11 for day in range(12)] for n in range(40)}
    series |= {(2, "F1"): [3, None, 5, 8], (None, "F1"): [1, 2, 3], (2, None): [4, 6]}
    return make_panel(spark, series).withColumn(
        "date", when(col("id") != 5, col("date"))
    )


def test_series_and_store_features_share_one_shuffle(spark, rows, capsys):
    with session_conf(spark, NO_BROADCAST_CONF):
        build_features(rows, spec=SPEC).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\bid#", capsys.readouterr().out)) == 1


def test_skewed_store_is_sharded_across_partitions_with_same_features(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(groups, "SHARD_ROWS", 24)
    expected = build_features(rows, spec=SPEC).toArrow()
    with session_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        result = (
            build_features(rows, spec=SPEC)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert_same_rows(result.drop_columns("task"), expected)
    assert result["task"].to_pandas().value_counts().max() < len(result) / 2


def test_long_date_range_uses_paged_lookup_with_same_features(spark):
    df = make_panel(
        spark, {(1, "A"): range(100), (1, "B"): [2] * 70, (2, "A"): range(40)}
    )
    df = df.withColumn("date", date_sub("date", 18_720)).where("id % 23 != 4")
    expected = build_features(df, spec=SPEC).toArrow()
    with session_conf(spark, NO_BROADCAST_CONF):
        result = build_features(df, spec=SPEC)
        assert_same_rows(result.toArrow(), expected)
    assert (
        "element_at(element_at("
        in result._jdf.queryExecution().optimizedPlan().toString()
    )
