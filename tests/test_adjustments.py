"""Tests for forecast reconciliation and point-in-time features against reference results."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from panelcast import Panel
from panelcast.operators.reconciliation import reconcile
from panelcast.plans.features import point_in_time_features
from tests import made_up
from tests.support import day, make_panel


def test_store_scale_factors_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    sales = make_panel(spark, {(1, "A"): [1], (1, "B"): [3], (2, "A"): [5]}).coalesce(1)
    store_targets = spark.createDataFrame(
        [(day(0), 1, 8.0)], "date date, store_nbr long, target double"
    )
    family_targets = spark.createDataFrame(
        [], "date date, family string, target double"
    )
    result_df = reconcile(
        sales.withColumnRenamed("sales", "p"), store_targets, family_targets, Panel(), 1
    )
    assert [row.reconciled for row in sorted(result_df.collect())] == pytest.approx(
        [2, 6, 5]
    )
    assert not any(
        "store_nbr" in call.args[0].columns for call in broadcast.call_args_list
    )


def test_point_in_time_features_use_only_data_received_by_each_date(spark, awkward_dir):
    tables = made_up.make_edge_case_tables()
    deliveries = sorted(
        (row for row in tables["sales_feed"] if row[3]), key=lambda row: row[1::-1]
    )
    rows = point_in_time_features(spark, awkward_dir).collect()
    assert sorted(row[:4] for row in rows) == [row[:4] for row in tables["future_days"]]
    for row in rows:
        received = [
            delivery[2:] for delivery in deliveries if delivery[1].date() <= row.date
        ]
        series_records = [
            record
            for record in tables["daily_sales"] + received
            if record[2:4] == row[2:4]
        ]
        sales_by_date = {
            record[1]: record[4] for record in series_records if record[1] < row.date
        }
        values = np.array(
            [None] * 84 + [sales_by_date[date] for date in sorted(sales_by_date)], float
        )
        expected = [values[-lag] for lag in (1, 7, 14, 28, 56, 84)]
        for window in (7, 28, 56):
            expected += [values[-window:].mean(), values[-window:].std(ddof=1)]
        assert row.last_date == max(sales_by_date, default=None)
        np.testing.assert_allclose(np.array(row[5:], float), expected, atol=1e-9)
