"""Jobs that ingest, incrementally update and export sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when

from panelcast.operators import feed
from panelcast.operators.ordering import add_row_index
from panelcast.operators.windows import add_trailing_features
from panelcast.plans.features import series_features
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources import csv_inputs, files
from panelcast.sources.csv_inputs import CsvLayout
from panelcast.sources.reading import read_table
from panelcast.sources.scratch import checkpoint
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.sources.tables import get_column_types, is_csv, write_table
from panelcast.threads import run_concurrently


def load_input_tables(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Parse the raw lines of the five CSV inputs into typed tables, quarantining malformed lines.

    If the settings point to CSV files, each is parsed using its own header, so columns may be in
    any order and extra columns are kept. With ``data.quoted_line_breaks``, multiline records are
    allowed and validated as a whole. Otherwise, lines are read from a table in the standard layout.

    Returns every record line with its status. Valid records are written to ``tables/``, which other
    jobs can use as their data directory. Fails on a missing source or, in strict mode, an invalid
    date; both checks run before any table is overwritten.
    """
    run = Run(spark, data_dir, settings)
    configured_paths = csv_inputs.get_source_paths(run.settings.data)
    paths = {source: run.input(path) for source, path in configured_paths.items()}
    if all(map(is_csv, paths.values())):
        lines_df = csv_inputs.read_lines(
            spark, paths, run.settings.data.quoted_line_breaks
        )
        layout = CsvLayout.of_files(spark, paths, run.panel)
    else:
        lines_df, layout = run.table(run.settings.data.lines_path), CsvLayout.standard(
            run.panel
        )
    validated_df = write_table(
        csv_inputs.validate_lines(lines_df, layout), run.output("checked_lines")
    )
    csv_inputs.require_loadable(lines_df, validated_df, run.settings.strict)
    csv_inputs.write_inputs(validated_df, layout, run.output("tables"))
    known_cols = {*get_column_types(run.panel), *run.panel.keys}
    fields = [
        col("record")[name].alias(name) for name in layout.types() if name in known_cols
    ]
    return validated_df.select("line_id", "source", "status", *fields)


def sorted_panel_export(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Write the history sorted by date and series, with the row index as ``row_nbr``.

    Reading ``sorted_panel/`` in filename order preserves the sort order.
    """
    run = Run(spark, data_dir, settings)
    raw_df = read_table(spark, run.input(run.settings.data.train_path), run.panel)
    indexed_df = add_row_index(raw_df, run.panel.row_key, "row_nbr")
    return write_table(indexed_df, run.output("sorted_panel"))


def sales_feed_upsert(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Upsert the feed's new dates, late-arriving rows and corrections into the stored history.

    ``sales_history/`` is a ``ChangeLog`` initialized from the history. It tracks each row's source
    delivery, so replaying a feed or merging an older feed after a newer one changes no values. A
    merge reads only the dates with deliveries and writes only the changed rows. Deliveries with a
    missing key go to ``quarantine/``. Returns the full table, with this merge's action on each row
    as ``outcome``.
    """
    run = Run(spark, data_dir, settings)
    batch_number = merge_feed(run, run.output_dir, run.feed)
    outcome = when(col(BATCH_COLUMN) == batch_number, col("outcome")).otherwise("kept")
    merged_df = get_or_create_history(run, run.output_dir).current()
    return merged_df.withColumn("outcome", outcome).drop(
        BATCH_COLUMN, *feed.DELIVERY_ORDER
    )


def get_or_create_history(run: Run, output_dir: str) -> ChangeLog:
    """Return ``sales_history/`` in ``output_dir``, initializing it from the run's history if empty."""
    table = ChangeLog(
        run.spark, files.resolve_path(output_dir, "sales_history"), run.panel.row_key
    )
    if not table.numbers():
        initial_df = feed.add_null_delivery_columns(run.history).withColumn(
            "outcome", lit("kept")
        )
        table.append(_partition_and_sort_by_date(initial_df, run.panel.date))
    return table


def merge_feed(
    run: Run, output_dir: str, deliveries_df: DataFrame, include_replays: bool = True
) -> int:
    """Upsert deliveries into ``sales_history/`` in ``output_dir`` and return the new batch number.

    If ``include_replays`` is false, deliveries that are already stored are skipped.
    """
    panel = run.panel
    quarantine = AppendOnlyTable(
        run.spark, files.resolve_path(output_dir, "quarantine")
    )
    table, latest_df, _ = run_concurrently(
        run.spark,
        lambda: get_or_create_history(run, output_dir),
        lambda: checkpoint(feed.get_latest_deliveries(deliveries_df, panel)),
        lambda: quarantine.append_new(deliveries_df.filter(~feed.has_key(panel))),
    )
    existing_df = table.current(feed.build_date_filter(latest_df, panel.date)).drop(
        BATCH_COLUMN
    )
    updates_df = feed.drop_superseded(latest_df, existing_df, panel, include_replays)
    return table.append(feed.merge_deliveries(existing_df, updates_df, panel))


def feature_table_refresh(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Incrementally update the stored lag and rolling features from the feed.

    ``series_features/`` is built from the history on the first run. Returns the refreshed rows:
    for each series with deliveries, all rows from the earliest delivered date onwards. A delivery
    older than the stored row's source delivery is ignored.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    features = series_features(run, run.panel.target)
    table = ChangeLog(spark, run.output("series_features"), panel.row_key)
    if not table.numbers():
        initial_df = feed.add_null_delivery_columns(
            run.history.select(*panel.row_key, panel.target)
        )
        # Sort within partitions to enable Parquet page skipping without shuffling the wide rows.
        table.append(
            add_trailing_features(initial_df, panel, features).sortWithinPartitions(
                panel.date
            )
        )
    latest_df = checkpoint(feed.get_latest_deliveries(run.feed, panel))
    existing_df = table.current(feed.build_date_filter(latest_df, panel.date))
    updates_df = checkpoint(feed.drop_superseded(latest_df, existing_df, panel))
    refreshed_df = checkpoint(
        feed.recompute_affected_features(table.current(), updates_df, panel, features)
    )
    table.append(refreshed_df)
    return refreshed_df.drop(*feed.DELIVERY_ORDER)


def _partition_and_sort_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Rebalance by month and sort partitions by date, so Parquet statistics enable data skipping."""
    rebalanced_df = df.withColumn("_month", trunc(date_col, "month")).hint(
        "rebalance", "_month"
    )
    return rebalanced_df.drop("_month").sortWithinPartitions(date_col)
