"""Tests for persisted job outputs and rerun behavior."""

import datetime as dt
import io
import json
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast import Panel
from panelcast.models.presets import PRESETS
from panelcast.operators.checks import DataValidationError
from panelcast.operators.windows import (
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.plans import diagnostics, experiments, ingest
from panelcast.plans.features import sales_lags, transactions_panel_features
from panelcast.settings import FeatureSpec
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.streaming.sales import stream_sales_upsert
from tests import made_up
from tests.support import assert_same_rows, day, read_csv, session_conf, make_settings

CSV_FILES = {
    "train_path": "id,date,store_nbr,family,sales,onpromotion\r\n1,2021-03-01,1,NA,2,0\r\n",
    "test_path": "id,date,store_nbr,family,onpromotion\n2,2021-03-02,1,NA,0\n",
    "oil_path": "date,dcoilwtico\n2021-03-01,\n",
    "hol_path": "date,description\n",
    "trans_path": "date,store_nbr,transactions\n2021-03-01,1,many\n",
}


def test_load_splits_lines_into_tables_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        lines_df = ingest.load_input_tables(spark, awkward_dir, make_settings(tmp_path))
    row_counts = {
        path.stem: pq.read_table(path).num_rows
        for path in (tmp_path / "tables").iterdir()
    }
    assert row_counts == {
        "daily_sales": 6,
        "future_days": 1,
        "oil_prices": 2,
        "holiday_events": 1,
        "store_transactions": 1,
        "rejected_lines": lines_df.filter("status != 'ok'").count(),
    }
    assert sales_lags(spark, str(tmp_path / "tables")).count() == 6


def test_load_from_csv_files(spark, tmp_path):
    for key, content in CSV_FILES.items():
        (tmp_path / f"{key}.csv").write_bytes(content.encode())
    settings = make_settings(
        tmp_path / "out", data={key: f"{key}.csv" for key in CSV_FILES}
    )
    lines_df = ingest.load_input_tables(spark, str(tmp_path), settings)
    statuses = dict(lines_df.select("source", "status").collect())
    assert statuses == {
        "train": "ok",
        "test": "ok",
        "oil": "ok",
        "transactions": "bad_number",
    }


def test_load_resolves_columns_from_csv_headers(spark, tmp_path):
    contents = CSV_FILES | {
        "train_path": "units,family,store_nbr,date,id\n2.5,007,1,2021-03-01,1\n",
        "hol_path": '"status","date","place, if any"\nmoved,2021-03-02,"Town, North"\n',
    }
    for key, content in contents.items():
        (tmp_path / f"{key}.csv").write_bytes(content.encode())
    data_config = {key: f"{key}.csv" for key in contents} | {"target_col": "units"}
    settings = make_settings(tmp_path / "out", data=data_config)
    tables_dir = tmp_path / "out/tables"
    ingest.load_input_tables(spark, str(tmp_path), settings)
    assert pq.read_table(tables_dir / "daily_sales.parquet").to_pylist() == [
        {"units": 2.5, "family": "007", "store_nbr": 1, "date": day(0), "id": 1}
    ]
    assert pq.read_table(tables_dir / "holiday_events.parquet").to_pylist() == [
        {"status": "moved", "date": day(1), "place, if any": "Town, North"}
    ]

    (tmp_path / "oil_path.csv").write_text("when,dcoilwtico\n")
    with pytest.raises(ValueError, match="no date column in: oil"):
        ingest.load_input_tables(spark, str(tmp_path), settings)


def test_load_fails_on_missing_source_or_bad_date_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="bad date"):
        ingest.load_input_tables(
            spark, awkward_dir, make_settings(tmp_path, strict=True)
        )
    lines = [
        line
        for line in made_up.make_edge_case_tables()["csv_lines"]
        if line[1] != "oil"
    ]
    data_dir = made_up.write_tables(tmp_path / "data", {"csv_lines": lines})
    with pytest.raises(ValueError, match="missing input sources: oil"):
        ingest.load_input_tables(spark, data_dir, make_settings(tmp_path))
    assert not (tmp_path / "tables").exists()


def test_export_is_globally_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingest.sorted_panel_export(spark, awkward_dir, make_settings(tmp_path))
    part_files = sorted((tmp_path / "sorted_panel").glob("*.parquet"))
    row_numbers = pa.concat_tables(map(pq.read_table, part_files))[
        "row_nbr"
    ].to_pylist()
    assert len(part_files) > 1 and row_numbers == list(range(len(row_numbers)))


def test_feed_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = ingest.sales_feed_upsert(spark, awkward_dir, make_settings(tmp_path))
    second_df = ingest.sales_feed_upsert(spark, awkward_dir, make_settings(tmp_path))
    assert_same_rows(
        second_df.drop("outcome").toArrow(), first_df.drop("outcome").toArrow()
    )
    assert second_df.filter("outcome = 'inserted'").isEmpty()
    null_key_ids = {
        row[0]
        for row in made_up.make_edge_case_tables()["sales_feed"]
        if None in row[3:6]
    }
    quarantined = AppendOnlyTable(spark, str(tmp_path / "quarantine")).read().collect()
    assert sorted(row.delivery_id for row in quarantined) == sorted(null_key_ids) != []


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (ingest.sales_feed_upsert, "quarantine"),
        (stream_sales_upsert, "current_sales/quarantine"),
    ],
)
def test_quarantines_records_with_null_key_and_null_received_at(
    spark, tmp_path, job, folder
):
    feed = [
        (1, None, None, None, 1, "A", 2.0, 0),
        (None, None, None, day(1), None, "A", 3.0, 0),
    ]
    data_dir = made_up.write_tables(tmp_path, {"sales_feed": feed * 2})
    assert job(spark, data_dir, make_settings(tmp_path / "out")).isEmpty()
    quarantined_df = AppendOnlyTable(spark, str(tmp_path / "out" / folder)).read()
    assert quarantined_df.orderBy("sales").collect() == feed


def test_upsert_pushes_down_date_filter_and_writes_only_changes(
    spark, tmp_path, monkeypatch
):
    history = [(n, day(n), 1, "A", 1.0, 0) for n in range(100)]
    correction = (1, dt.datetime(2021, 8, 1), None, day(7), 1, "A", 8.0, None)
    data_dir = made_up.write_tables(
        tmp_path, {"daily_sales": history, "sales_feed": [correction]}
    )
    original_merge = ingest.feed.merge_deliveries
    plans = io.StringIO()

    def capture_plan_and_merge(stored_df, *args):
        with redirect_stdout(plans):
            stored_df.explain("formatted")
        return original_merge(stored_df, *args)

    monkeypatch.setattr(ingest.feed, "merge_deliveries", capture_plan_and_merge)
    ingest.sales_feed_upsert(spark, data_dir, make_settings(tmp_path / "out"))
    assert f"EqualTo(date,{day(7)})" in plans.getvalue()
    assert (
        AppendOnlyTable(spark, str(tmp_path / "out/sales_history")).read().count()
        == 101
    )


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    settings = make_settings(tmp_path)
    spec = FeatureSpec()
    merged_df = ingest.sales_feed_upsert(spark, awkward_dir, settings)
    features = lags("sales", spec.lags) + build_rolling_features(
        "sales", spec.rolling_windows, spec.rolling_stats
    )
    expected = add_trailing_features(
        merged_df.select(*Panel().row_key, "sales"), Panel(), features
    ).toArrow()
    for _ in range(2):
        ingest.feature_table_refresh(spark, awkward_dir, settings)
        stored_df = ChangeLog(
            spark, str(tmp_path / "series_features"), Panel().row_key
        ).current()
        assert_same_rows(
            stored_df.drop("received_at", "delivery_id", BATCH_COLUMN).toArrow(),
            expected,
        )


def test_refresh_returns_only_affected_series_from_correction_date(spark, tmp_path):
    history = [(n * 2 + s, day(n), s, "A", 1.0, 0) for n in range(10) for s in (0, 1)]
    correction = (1, dt.datetime(2021, 4, 1), None, day(7), 1, "A", 8.0, None)
    tables = {"daily_sales": history, "sales_feed": [correction] * 2}
    refreshed_df = ingest.feature_table_refresh(
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert refreshed_df.orderBy("date").select(
        "store_nbr", "sales", "rmean_7"
    ).collect() == [
        (1, 8, 1),
        (1, 1, 2),
        (1, 1, 2),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.sales_feed_upsert, "sales_history"),
        (ingest.feature_table_refresh, "series_features"),
    ],
)
def test_stale_feed_does_not_overwrite_newer_records(spark, tmp_path, job, table):
    history = [(n, day(n), 1, "A", 1.0, 0) for n in range(3)]
    for received_day, sales, expected in ((2, 8.0, 8.0), (1, 3.0, 8.0), (3, 5.0, 5.0)):
        feed = [
            (
                9 - received_day,
                dt.datetime(2021, 4, received_day),
                None,
                day(1),
                1,
                "A",
                sales,
                0,
            )
        ]
        tables = {"daily_sales": history, "sales_feed": feed}
        data_dir = made_up.write_tables(tmp_path / str(received_day), tables)
        job(spark, data_dir, make_settings(tmp_path / "out"))
        stored_df = ChangeLog(
            spark, str(tmp_path / "out" / table), Panel().row_key
        ).current()
        assert [row.sales for row in stored_df.orderBy("date").collect()] == [
            1,
            expected,
            1,
        ]


def test_transactions_panel_uses_configured_columns(spark, tmp_path):
    data = {"shop": ["x"] * 3, "day": [day(n) for n in range(3)], "receipts": [5, 7, 9]}
    pq.write_table(pa.table(data), tmp_path / "store_transactions.parquet")
    column_config = {"id_cols": ("shop",), "date_col": "day", "target_col": "receipts"}
    transactions_config = column_config | {"lags": (2,), "rolling_windows": ()}
    settings = make_settings(
        transactions=transactions_config, features={"use_holidays": False}
    )
    last_row = (
        transactions_panel_features(spark, str(tmp_path), settings)
        .orderBy("day")
        .tail(1)[0]
    )
    assert last_row.asDict() == {
        "day": day(2),
        "shop": "x",
        "receipts": 9,
        "dow": 2,
        "lag_2": 5,
    }


def test_error_tables_are_written_as_csv(spark, awkward_dir, tmp_path):
    errors = diagnostics.errors_by_segment(
        spark, awkward_dir, make_settings(tmp_path)
    ).collect()
    for dimension in ("family", "store", "dow"):
        rows = [row for row in errors if row.dimension == dimension]
        expected = sorted(rows, key=lambda row: (-row.abs_mae_resid, row.segment))
        csv_rows = read_csv(tmp_path / f"errors_by_{dimension}")
        assert [row["segment"] for row in csv_rows] == [row.segment for row in expected]
    for _ in range(2):
        diagnostics.fold_metrics_summary(spark, awkward_dir, make_settings(tmp_path))
    assert [row["fold"] for row in read_csv(tmp_path / "fold_log")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_strict_validation_fails_only_for_invalid_predictions(
    spark, awkward_dir, tmp_path
):
    strict_settings = make_settings(strict=True)
    with pytest.raises(DataValidationError, match="n_missing"):
        diagnostics.forecast_validation(spark, awkward_dir, strict_settings)
    history = made_up.make_edge_case_tables()["daily_sales"]
    valid_tables = {
        "daily_sales": history,
        "member_predictions": [(r[0], 1, 0, 2) for r in history],
    }
    report_df = diagnostics.forecast_validation(
        spark, made_up.write_tables(tmp_path, valid_tables), strict_settings
    )
    assert [row.passed for row in report_df.collect()] == [True] * 3


def test_evaluates_arbitrary_model_predictions_from_csv(spark, tmp_path):
    history = [(n, day(n), 1, "A", 10.0, 0) for n in range(3)]
    data_dir = made_up.write_tables(tmp_path, {"daily_sales": history})
    (tmp_path / "mine.csv").write_text(
        "sales,id,pred_old,pred_new\n0,0,4,12\n0,1,NaN,9\n0,7,1,1\n"
    )
    settings = make_settings(
        data={"predictions_path": "mine.csv"},
        blend={"members": ("old", "new"), "weights": ()},
    )
    metrics_df = diagnostics.model_comparison(spark, data_dir, settings)
    expected = [("old", 1, 6), ("new", 2, 1.5), ("blend", 1, 2)]
    assert metrics_df.select("model", "n_rows", "mae").collect() == expected


def test_imports_legacy_experiment_log_from_csv(spark, tmp_path):
    (tmp_path / "runs.csv").write_text("model;smape\nxgb;51.5\n")
    settings = make_settings(data={"old_logs_path": "runs.csv", "old_logs_sep": ";"})
    log_df = experiments.experiment_log_import(spark, str(tmp_path), settings)
    assert log_df.select("model", "smape").collect() == [("xgb", 51.5)]


def test_experiment_log_append_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        log_df = experiments.experiment_log_append(
            spark, awkward_dir, make_settings(tmp_path)
        )
    assert log_df.count() == log_df.select("run_id").distinct().count() == 120


def test_exported_best_trial_params_are_valid_preset_overrides(
    spark, sample_dir, tmp_path
):
    best_trials_df = experiments.tuning_best_trials(
        spark, sample_dir, make_settings(tmp_path)
    )
    part_files = (tmp_path / "best_settings").glob("*.json")
    studies = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    tree_counts = {
        s["study_id"]: PRESETS["xgb"].override(s["params"]).n_estimators
        for s in studies
    }
    assert tree_counts == dict(
        best_trials_df.select("study_id", "n_estimators").collect()
    )
