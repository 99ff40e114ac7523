"""Tests for file I/O, stored tables, the experiment log and the shared scratch directory."""

import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from panelcast import Panel
from panelcast.plans.experiments import experiment_log_import
from panelcast.sources import files, scratch
from panelcast.sources.experiment_log import (
    ExperimentLog,
    parse_log_files,
    read_log_files,
)
from panelcast.sources.reading import read_table
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.sources.tables import write_csv, write_json_lines, write_table
from tests.support import assert_same_rows, column, make_panel, read_csv, make_settings


def with_failing_column(df, col_name):
    """Replace a column with an expression that fails the job when evaluated."""
    return df.withColumn(
        col_name, raise_error(lit("stop")).cast(df.schema[col_name].dataType)
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    names = ["A,B", 'PIES 9" ROUND', " padded ", "NA", "007", "back\\slash", "麺類"]
    df = make_panel(spark, {(1, name): [1.5, None] for name in names})
    write_csv(df, str(tmp_path / "sales.csv"))
    loaded_df = read_table(spark, str(tmp_path / "sales.csv"), Panel())
    assert_same_rows(loaded_df.toArrow(), df.toArrow())


def test_csv_reader_resolves_types_by_column_name_and_rejects_malformed_dates(
    spark, tmp_path
):
    path = tmp_path / "holidays.csv"
    path.write_text("kind,date\nfair,2021-03-01\n")
    assert read_table(spark, str(path), Panel()).first() == (
        "fair",
        dt.date(2021, 3, 1),
    )
    path.write_text("kind,date\nfair,soon\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(path), Panel()).collect()


@pytest.mark.parametrize("write", [write_csv, write_json_lines, write_table])
def test_write_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    output_dir = tmp_path / "May results"
    for _ in range(2):
        write(spark.range(3), str(output_dir))
    notes_path = output_dir / "notes.txt"
    notes_path.write_text("kept")
    for existing_path in (output_dir, notes_path):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(existing_path))
    assert notes_path.read_text() == "kept"


def test_overwrite_handles_glob_characters_in_path(spark, tmp_path):
    for n_rows in (3, 2):
        write_csv(spark.range(n_rows), str(tmp_path / "run [1]"))
    assert len(read_csv(tmp_path / "run [1]")) == 2


def test_path_resolution_and_write_once_markers(spark, tmp_path):
    assert (
        files.resolve_path("hdfs://cluster/out", "models")
        == "hdfs://cluster/out/models"
    )
    assert files.resolve_path("/out", "hdfs://cluster/log") == "hdfs://cluster/log"
    assert files.resolve_path("/out", "/log") == "/log"
    marker_path = str(tmp_path / "done.json")
    files.publish_json(spark, marker_path, 1)
    with pytest.raises(FileExistsError):
        files.publish_json(spark, marker_path, 2)
    assert files.read_json(spark, marker_path) == 1
    assert files.list_names(spark, str(tmp_path)) == ["done.json"]


def test_change_log_returns_latest_record_per_key_and_appends_atomically(
    spark, tmp_path
):
    table = ChangeLog(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.current()
    table.append(spark.range(4).withColumn("state", lit("old")))
    snapshot_df = table.current()
    changes_df = spark.range(3, 6, 2).withColumn("state", lit("new"))
    with pytest.raises(PySparkException):
        table.append(with_failing_column(changes_df, "state"))
    assert column(table.current(), "state", "id") == ["old"] * 4

    for batch_id in (9, 9):
        table.append(changes_df, batch_id)
    assert table.append(spark.sql("SELECT 5L AS id, 'newest' AS state")) == 10
    assert column(table.current(), "state", "id") == ["old"] * 3 + ["new", "newest"]
    assert column(
        table.current(lambda df: df.filter("id > 1")), BATCH_COLUMN, "id"
    ) == [0, 9, 10]
    assert (
        snapshot_df.count() == 4
        and AppendOnlyTable(spark, str(tmp_path)).read().count() == 7
    )


def test_named_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.append(with_failing_column(spark.range(3), "id"), "first")
    assert table.read("id bigint").count() == 0
    for _ in range(2):
        table.append(spark.range(3), "first")
    table.append(spark.range(1))
    assert column(table.read(), "id", "id") == [0, 0, 1, 2]


def test_experiment_log_schema_evolution_preserves_existing_records(spark, tmp_path):
    log = ExperimentLog(spark, str(tmp_path / "log"))
    assert log.read().count() == 0
    log.append(
        spark.sql("SELECT 1 AS n, map('depth', 6) AS params, double('NaN') AS rmse")
    )
    before = log.read().first().asDict()
    assert (json.loads(before["params"]), before["rmse"]) == ({"depth": 6}, None)
    assert before["logged_at"].microsecond == 0

    with pytest.raises(PySparkException):
        log.append(with_failing_column(spark.sql("SELECT 2 AS n"), "n"))
    log.append(spark.sql("SELECT 3 AS n, 'night' AS queue"))
    first, second = log.read().orderBy("n").collect()
    assert first.asDict() == before | {"queue": None}
    assert (second.n, second.queue, second.params) == (3, "night", None)


def test_log_reader_parses_files_and_tolerates_missing_path(spark, tmp_path):
    (tmp_path / "runs.csv").write_bytes(b"model;cv_step\r\nxgb;7.0\r\n")
    records_df = parse_log_files(
        read_log_files(spark, str(tmp_path), ";"), quoted_breaks=True
    )
    assert records_df.select("line_nbr", "model", "cv_step").collect() == [
        (2, "xgb", 7)
    ]
    assert (
        parse_log_files(read_log_files(spark, str(tmp_path / "none.csv"))).count() == 0
    )


def test_log_import_parses_multiline_fields_and_skips_malformed_records(
    spark, tmp_path
):
    # The unclosed quote in the second record is synthetic.
    text = 'model,notes\r\nxgb,"two\r\n\nlines"\r\ncut,"off\r\nlgbm,"said ""so""\n"\r\ncat,plain'
    (tmp_path / "runs.csv").write_bytes(text.encode())
    settings = make_settings(data={"old_logs_path": "runs.csv"})
    records_df = experiment_log_import(spark, str(tmp_path), settings).orderBy(
        "line_nbr"
    )
    expected = [("xgb", "two\r\n\nlines"), ("lgbm", 'said "so"\n'), ("cat", "plain")]
    assert records_df.select("model", "notes").collect() == expected


def test_experiment_log_handles_type_changes_in_any_append_order(spark, tmp_path):
    queries = [
        "SELECT 1L AS run_id, 41.5d AS smape, 4 AS tag, array(1, 2) AS `fold.sizes`",
        "SELECT 2L AS run_id, 'failed' AS smape, '007' AS tag, NULL AS `fold.sizes`",
        "SELECT 3L AS run_id, double('NaN') AS smape, true AS tag",
    ]
    for subdir, ordered_queries in (("forth", queries), ("back", queries[::-1])):
        log = ExperimentLog(spark, str(tmp_path / subdir))
        for query in ordered_queries:
            log.append(spark.sql(query))
        values_df = log.values(["smape", "tag"]).orderBy("run_id", "field")
        assert values_df.select("kind", "number_value", "text_value").collect() == [
            *[("number", 41.5, None), ("number", 4, None)],
            *[("text", None, "failed"), ("text", None, "007")],
            *[("missing", None, None), ("other", None, None)],
        ]
        records = log.read().orderBy("run_id").collect()
        assert [
            (row.smape, row.tag.toPython(), row["fold.sizes"]) for row in records
        ] == [
            (41.5, 4, [1, 2]),
            (None, "007", None),
            (None, True, None),
        ]


def test_experiment_log_appends_to_existing_table_with_plain_columns(spark, tmp_path):
    existing_df = spark.sql(
        "SELECT 1L AS run_id, 2d AS rmse, TIMESTAMP_NTZ'2021-03-01' AS logged_at"
    )
    AppendOnlyTable(spark, str(tmp_path)).append(existing_df)
    log = ExperimentLog(spark, str(tmp_path))
    assert log.read().collect() == existing_df.collect()
    log.append(spark.sql("SELECT 2L AS run_id, 3d AS rmse"))
    assert column(log.read(), "rmse", "run_id") == [2, 3]


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(5)) as staged_df:
        staged_path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 5
    root = Path(urlparse(scratch.ensure_checkpoint_dir(spark)).path)
    assert root in staged_path.parents and root.exists() and not staged_path.exists()


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs://cluster/scratch"}
    scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
    assert checkpoint_dirs == ["hdfs://cluster/scratch"]
