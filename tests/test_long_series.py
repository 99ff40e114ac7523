"""Tests for series that span many partitions, checked against a single window per series."""

import datetime as dt

import numpy as np
import pytest

from panelcast import Panel, Settings
from panelcast.operators.long_series import add_trailing_in_blocks, interpolate_globally
from panelcast.operators.windows import (
    STAT_LABELS,
    Trailing,
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.plans.features import timestamped_panel_features
from tests.support import assert_same_rows, column, session_conf

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("block_rows", [1, 170])
def test_overlapping_blocks_match_single_window_per_series(spark, block_rows):
    df = spark.range(3000).selectExpr(
        "id AS tick",
        "CASE WHEN id % 500 = 0 THEN 'short' WHEN id % 10 = 0 THEN NULL ELSE 'long' END AS sensor",
        "if(id % 211 = 0, NULL, sin(id) * 100) AS load",
    )
    features = lags("load", [1, 40]) + build_rolling_features(
        "load", [3, 28], [*STAT_LABELS]
    )
    features += [Trailing("so_far", "load", "mean", 9, partial=True)]
    expected_df = add_trailing_features(
        df, Panel(keys=("sensor",), date="tick"), features
    )
    with session_conf(spark, NO_COALESCING_CONF):
        blockwise_df = add_trailing_in_blocks(
            df, ["sensor"], ["tick"], features, block_rows
        )
        result = blockwise_df.selectExpr(
            "*", "if(sensor = 'long', spark_partition_id(), -1)"
        ).toArrow()
    assert len(set(result.columns[-1].to_pylist())) > 5
    assert_same_rows(result.select(blockwise_df.columns), expected_df.toArrow())


@pytest.mark.parametrize("known", [(130, 131, 700, 790), (0, 799), (400,), ()])
def test_interpolates_gaps_across_block_boundaries(spark, capsys, known):
    rows = [(-n, float(n * n) if n in known else None) for n in range(800)]
    df = spark.createDataFrame(rows, "back long, price double").selectExpr(
        "-back AS n", "price"
    )
    interpolated_df = interpolate_globally(df, ["n"], "price")
    interpolated_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out
    expected = np.interp(range(800), known, np.square(known)) if known else [None] * 800
    assert column(interpolated_df, "price", "n") == pytest.approx(list(expected))


def test_timestamped_panel_uses_configured_columns_and_frequency(spark, tmp_path):
    readings = [
        (1, "00:05", 7, 1),
        (2, "00:10", 7, 3),
        (3, "00:20", 7, 6),
        (4, "00:20", 8, 50),
    ]
    lines = [
        f"{n},2021-03-01T{time}:00,{meter},{load}" for n, time, meter, load in readings
    ]
    (tmp_path / "meters.csv").write_text("\n".join(["n,date,meter,load", *lines]))
    column_config = {
        "id_cols": ["meter"],
        "date_col": "date",
        "target_col": "load",
        "row_id_col": "n",
    }
    events_config = column_config | {
        "path": "meters.csv",
        "freq": "15min",
        "covariate": ["8"],
    }
    features_config = {"lags": [1], "rolling_windows": []}
    settings = Settings.from_dict(
        {"events": events_config, "features": features_config}
    )
    start = dt.datetime(2021, 3, 1)
    result = timestamped_panel_features(spark, tmp_path, settings)
    assert result.columns == ["n", "date", "meter", "load", "lag_1", "8_load"]
    assert sorted(result.collect()) == [
        (1, start, "7", 2, None, 50),
        (3, start.replace(minute=15), "7", 6, 2, 50),
        (4, start.replace(minute=15), "8", 50, None, 50),
    ]
    with pytest.raises(ValueError, match="finer than days"):
        Settings.from_dict({"events": {"freq": "W"}})
