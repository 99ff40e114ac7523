"""Tests that features computed from stored series match Spark window function results."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from panelcast import Panel
from panelcast.operators import stored_series
from panelcast.operators.features import build_features
from panelcast.operators.slices import LONG_HISTORY_ROWS
from panelcast.operators.windows import STAT_LABELS, Trailing, add_trailing_features
from panelcast.plans.training import training_table
from panelcast.run import Run
from panelcast.settings import FeatureSpec, GroupSpec
from tests.support import assert_same_rows, make_panel, session_conf


def stored_bytes(df):
    paths = [Path(urlparse(uri).path) for uri in df.inputFiles()]
    return sum(
        path.stat().st_size for path in paths if path.parent.name.startswith("rows")
    )


@pytest.fixture(scope="module")
def rows(spark):
    noisy_sales = [*np.random.default_rng(1).normal(1e6, 3, 60)]
    noisy_sales[20], noisy_sales[45] = None, np.inf
    series = {
        (1, "A"): noisy_sales,
        (1, "B"): range(40),
        (2, "A"): [None, 3],
        (3, "A"): [5],
    }
    df = make_panel(
        spark, series | {(None, "A"): range(20), (2, None): [4, 6, None, 1]}
    )
    return df.withColumn("date", when(col("id") != 70, col("date"))).filter("id != 80")


def test_trailing_features_match_window_functions_exactly(rows, monkeypatch):
    monkeypatch.setattr(stored_series, "CHUNK_ROWS", 100)
    features = [
        Trailing(f"{stat}_{size}_{is_partial}", "sales", stat, size, is_partial)
        for stat in ("lag", *STAT_LABELS)
        for size, is_partial in ((1, False), (4, False), (14, False), (14, True))
    ]
    expected_df = add_trailing_features(rows, Panel(), features).sort("id")
    with stored_series.stored_trailing(rows, Panel(), features, {}) as actual_df:
        actual_df = actual_df.select(*expected_df.columns).sort("id")
        assert actual_df.dtypes == expected_df.dtypes
        assert [*map(repr, actual_df.collect())] == [*map(repr, expected_df.collect())]


def test_group_aggregates_match_for_key_and_non_key_columns(rows):
    groups = tuple(GroupSpec((name,), (2,)) for name in ("family", "onpromotion"))
    spec = FeatureSpec(lags=(1,), rolling_windows=(7,), group_aggregates=groups)
    with ExitStack() as storage:
        actual = build_features(rows, spec=spec, storage=storage).toArrow()
    assert_same_rows(actual, build_features(rows, spec=spec).toArrow())


def test_long_history_materializes_series_instead_of_features(spark, tmp_path):
    sales = np.random.default_rng(2).poisson(50, (40, 300))
    history_df = make_panel(
        spark, {(n % 2, f"F{n}"): values for n, values in enumerate(sales)}
    )
    history_df.write.parquet(str(tmp_path / "daily_sales.parquet"))
    covariate_flags = dict.fromkeys(
        ["use_oil", "use_holidays", "use_transactions"], False
    )
    run = Run(spark, tmp_path).with_settings(features=FeatureSpec(**covariate_flags))
    with training_table(run) as train_df:
        expected = train_df.toArrow()
        baseline_bytes = stored_bytes(train_df)
    with session_conf(spark, {LONG_HISTORY_ROWS: "0"}), training_table(run) as train_df:
        assert_same_rows(train_df.toArrow(), expected)
        assert 0 < stored_bytes(train_df) < baseline_bytes / 3
