"""Tests for row indexing, exact quantiles and top-k selection on skewed data."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, spark_partition_id
from panelcast.operators.ordering import (
    compute_exact_quantiles,
    get_top_k,
    add_row_index,
)
from tests.support import column, session_conf

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    group_expr = (
        "CASE WHEN id = 0 THEN 'single' WHEN id <= 20 THEN 'twenty' ELSE 'hot' END"
    )
    return spark.range(6000).selectExpr(
        "id", f"{group_expr} AS g", "double(id * 37 % 101) AS v"
    )


def values_by_group(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.g].append(row.v)
    return groups


def test_row_index_is_contiguous_and_spreads_hot_key_across_partitions(spark, skewed):
    with session_conf(spark, NO_COALESCING_CONF):
        indexed_df = add_row_index(skewed, ["g", "v", "id"], "place")
    rows = indexed_df.withColumn("task", spark_partition_id()).collect()
    assert [row.place for row in rows] == list(range(6000))
    assert rows == sorted(rows, key=lambda row: (row.g, row.v, row.id))
    assert len({row.task for row in rows if row.g == "hot"}) == 8


def test_exact_quantiles_match_in_memory_sort(spark, skewed):
    quantiles = {"low": Fraction(1, 20), "high": Fraction(19, 20), "top": Fraction(1)}
    with session_conf(spark, NO_COALESCING_CONF):
        actual = {
            row.g: row
            for row in compute_exact_quantiles(
                skewed, "g", "v", "id", quantiles
            ).collect()
        }
    for group, values in values_by_group(skewed).items():
        ranks = [math.ceil(quantile * len(values)) for quantile in quantiles.values()]
        assert actual[group] == (
            group,
            len(values),
            *[sorted(values)[rank - 1] for rank in ranks],
        )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_in_memory_sort(skewed, k):
    actual = values_by_group(
        get_top_k(skewed, ["g"], [desc("v"), "id"], k, "n").orderBy("n")
    )
    expected = {
        g: sorted(v, reverse=True)[:k] for g, v in values_by_group(skewed).items()
    }
    assert actual == expected
