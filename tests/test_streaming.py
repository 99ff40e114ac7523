"""Tests that streaming results are independent of batching, arrival order and restarts."""

import datetime as dt
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.catalog import equivalent_sql, jobs
from panelcast.sources import files
from panelcast.sources.stored import AppendOnlyTable
from tests import made_up
from tests.support import assert_same_rows, day, run_sql, make_settings

STREAMED_TABLES = {
    "stream_sales_upsert": ["sales_feed"],
    "stream_family_week_totals": ["sales_feed"],
    "stream_next_day_features": ["sales_feed"],
    "stream_sales_alerts": ["sales_feed"],
    "stream_late_deliveries": ["sales_feed"],
    "stream_forecast_accuracy": ["member_predictions", "daily_sales"],
    "stream_model_scoring": ["future_days"],
}


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Run a job on three files of shuffled rows, crashing and restarting after the second batch.

    This is the worst case: the batch is written but not committed to the checkpoint, so it replays.
    """
    tables = made_up.make_edge_case_tables()
    data_dir = tmp_path / "data"
    settings = make_settings(tmp_path / "out", stream={"files_per_batch": 1})
    original_publish = files.publish_json

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("crash made up for the test")

    def write_input_batch(streamed_tables, batch_id):
        for table in streamed_tables:
            path = data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
            made_up.write_rows(path, table, tables[table][batch_id::3])
            # Backdate each file's modification time to a month before the previous file's.
            os.utime(path, (time.time() - batch_id * 30 * 86400,) * 2)

    def run_job(name):
        job = jobs()[name]
        streamed_tables = STREAMED_TABLES[name]
        for table, rows in tables.items():
            random.Random(3).shuffle(rows)
            if table not in streamed_tables:
                made_up.write_rows(data_dir / f"{table}.parquet", table, rows)
        write_input_batch(streamed_tables, 0)
        job(spark, str(data_dir), settings)
        write_input_batch(streamed_tables, 1)
        write_input_batch(streamed_tables, 2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(files, "publish_json", publish_and_crash)
            job(spark, str(data_dir), settings)
        return job(spark, str(data_dir), settings)

    return run_job


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name in equivalent_sql()]
)
def test_streaming_result_matches_batch_result(spark, run_with_a_crash, tmp_path, name):
    result_df = run_with_a_crash(name)
    assert_same_rows(
        result_df.toArrow(), run_sql(equivalent_sql()[name], tmp_path / "data")
    )


def test_deliveries_with_null_keys_are_quarantined_exactly_once(
    spark, run_with_a_crash, tmp_path
):
    run_with_a_crash("stream_sales_upsert")
    quarantine_df = AppendOnlyTable(
        spark, str(tmp_path / "out/current_sales/quarantine")
    ).read()
    null_key_ids = {
        row[0]
        for row in made_up.make_edge_case_tables()["sales_feed"]
        if None in row[3:6]
    }
    assert sorted(row.delivery_id for row in quarantine_df.collect()) == sorted(
        null_key_ids
    )


def test_streaming_forecasts_match_batch_forecasts(run_with_a_crash):
    pdf = run_with_a_crash("stream_model_scoring").toArrow().to_pandas()
    assert sorted(pdf.id) == [
        row[0] for row in made_up.make_edge_case_tables()["future_days"]
    ]
    assert pdf.sales.equals(pdf.batch_sales) and (pdf.sales >= 0).all()
    assert pdf.sales.corr(pdf.day_lag_28) > 0.5


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_partitioned_source_matches_single_file_source(
    spark, awkward_dir, tmp_path, name
):
    path_keys = {
        "sales_feed": "feed_path",
        "daily_sales": "train_path",
        "future_days": "test_path",
    }
    table = STREAMED_TABLES[name][-1]
    partitioned_dir = tmp_path / "by_date"
    pq.write_to_dataset(
        pq.read_table(f"{awkward_dir}/{table}.parquet"), partitioned_dir, ["date"]
    )
    settings = make_settings(
        tmp_path / "out", data={path_keys[table]: str(partitioned_dir)}
    )
    result = jobs()[name](spark, awkward_dir, settings).toArrow()
    if name in equivalent_sql():
        assert_same_rows(result, run_sql(equivalent_sql()[name], awkward_dir))
    else:
        assert_same_rows(
            result, jobs()[name](spark, awkward_dir, make_settings()).toArrow()
        )


@pytest.mark.parametrize(
    "name",
    ["stream_sales_upsert", "stream_family_week_totals", "stream_next_day_features"],
)
def test_write_amplification_stays_low_across_micro_batches(spark, tmp_path, name):
    made_up.write_rows(tmp_path / "daily_sales.parquet", "daily_sales", [])
    feed = [(n, dt.datetime(2021, 3, 2), n, day(0), n, "A", 1.0, 0) for n in range(800)]
    for batch_id in range(8):
        path = tmp_path / f"sales_feed.parquet/{batch_id}.parquet"
        made_up.write_rows(path, "sales_feed", feed[batch_id::8])
    settings = make_settings(tmp_path / "out", stream={"files_per_batch": 1})
    jobs()[name](spark, str(tmp_path), settings)
    rows_written = sum(
        pq.read_metadata(part).num_rows
        for part in (tmp_path / "out").rglob("*.parquet")
    )
    assert len(feed) <= rows_written < 1.1 * len(feed)
