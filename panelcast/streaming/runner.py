"""Helpers for reading tables as streams and processing all available micro-batches."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from panelcast.functions.values import replace_nan_with_null
from panelcast.operators.feed import build_date_filter
from panelcast.panel import Panel
from panelcast.run import Run
from panelcast.session import STREAM_STATE_CONF
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.stored import ChangeLog
from panelcast.sources.tables import (
    DELIVERY_ID_COLUMN,
    RECEIVED_AT_COLUMN,
    get_column_types,
    empty_table,
)

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"

BEFORE_FIRST_BATCH = -1

BatchHandler = Callable[[DataFrame, int], None]


def build_panel_schema(panel: Panel, *leading_columns: str) -> str:
    """Return the DDL schema for a stream of panel rows, with any ``leading_columns`` first."""
    types = get_column_types(panel)
    columns = [
        *leading_columns,
        panel.row_id,
        *panel.row_key,
        panel.target,
        panel.promotion,
    ]
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)


def read_stream(run: Run, table: str, schema: str) -> DataFrame:
    """Read a Parquet table in the data directory as a file stream, replacing NaN with null.

    The table may be a single file, a directory of files or a partitioned directory.
    """
    path = run.input(table).rstrip("/")
    if not files.is_folder(run.spark, path):
        # The file source requires a directory or a glob. Braces make a glob that matches one file.
        parent, name = posixpath.split(path)
        path = f"{parent}/{{{name}}}"
    reader = run.spark.readStream.schema(schema).options(
        maxFilesPerTrigger=run.settings.stream.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return replace_nan_with_null(
        reader.parquet(path).select(*StructType.fromDDL(schema).names)
    )


def read_feed(run: Run) -> DataFrame:
    """Read the store delivery feed as a stream."""
    schema = build_panel_schema(run.panel, DELIVERY_ID_COLUMN, RECEIVED_AT_COLUMN)
    return read_stream(run, run.settings.data.feed_path, schema)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row doesn't cause data skew.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def process_available_batches(
    stream_df: DataFrame, output_dir: str, handler: BatchHandler
) -> None:
    """Call ``handler`` on each available micro-batch, checkpointing progress under ``output_dir``.

    For an aggregation, a batch contains only the updated keys. Each batch is materialized once,
    which also commits the streaming state, so ``handler`` may read it repeatedly or skip it on
    replay. If no file has ever arrived, ``handler`` receives an empty batch to create its tables.

    State is stored on disk unless the session configuration overrides this.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: handler(checkpoint(batch_df), batch_id)
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
    )
    unset_keys = STREAM_STATE_CONF.keys() - spark.conf.getAll.keys()
    try:
        for key in unset_keys:
            spark.conf.set(key, STREAM_STATE_CONF[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()
    if not files.list_names(spark, f"{output_dir}/progress/commits"):
        handler(empty_table(spark, stream_df.schema), BEFORE_FIRST_BATCH)


def make_summary_handler(
    detail_table: ChangeLog,
    summary_table: ChangeLog,
    date_column: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> BatchHandler:
    """Return a handler that appends each batch to ``detail_table`` and re-aggregates affected dates.

    Recomputing the aggregates instead of incrementing them lets corrections replace earlier values
    and makes replays idempotent. ``date_column`` must be a key column of both tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        detail_table.append(batch_df, batch_id)
        summary_table.append(
            summarize(detail_table.current(build_date_filter(batch_df, date_column))),
            batch_id,
        )

    return process_batch
