"""Streaming jobs that update sales tables from the store delivery feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when

from panelcast.functions.calendar import week_start
from panelcast.operators.feed import DELIVERY_ORDER, has_key, get_latest_deliveries
from panelcast.operators.ordering import get_latest_rows
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.sources.tables import DELIVERY_ID_COLUMN, RECEIVED_AT_COLUMN
from panelcast.streaming.runner import (
    process_available_batches,
    make_summary_handler,
    read_feed,
)
from panelcast.threads import run_concurrently


def stream_sales_upsert(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Upsert the latest delivery for each series and date into the current sales table.

    The streaming state holds the latest delivery per key, and each batch writes only the affected
    keys. Deliveries with a missing key are quarantined.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("current_sales")
    feed_df = read_feed(run)
    table = ChangeLog(spark, f"{output_dir}/table", panel.row_key)
    quarantine_table = AppendOnlyTable(spark, f"{output_dir}/quarantine")
    columns = [
        *panel.row_key,
        DELIVERY_ID_COLUMN,
        RECEIVED_AT_COLUMN,
        panel.target,
        panel.promotion,
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(has_key(panel)).select(*columns)
        invalid_df = batch_df.filter(~has_key(panel))
        run_concurrently(
            spark,
            lambda: table.append(valid_df, batch_id),
            lambda: quarantine_table.append_new(invalid_df),
        )

    # Deliveries with a missing key are deduplicated on the entire row, so distinct ones are retained.
    tagged_df = feed_df.withColumn(
        "_keyless", when(~has_key(panel), struct(*feed_df.columns))
    )
    latest_df = get_latest_rows(tagged_df, [*panel.row_key, "_keyless"], DELIVERY_ORDER)
    process_available_batches(latest_df.drop("_keyless"), output_dir, process_batch)
    return table.current().drop(BATCH_COLUMN)


def stream_family_week_totals(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Maintain weekly sales totals per family, accounting for late rows and corrections."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("family_week_totals")
    week_column = "week_start"
    daily_table = ChangeLog(spark, f"{output_dir}/days", [week_column, *panel.row_key])
    weekly_table = ChangeLog(spark, f"{output_dir}/table", [week_column, panel.family])

    def compute_weekly_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(week_column, panel.family).agg(
            count("*").alias("n_rows"),
            count(panel.target).alias("n_known"),
            F.sum(panel.target).alias("total_sales"),
        )

    latest_df = get_latest_deliveries(
        read_feed(run).select(*panel.row_key, *DELIVERY_ORDER, panel.target), panel
    )
    sales_df = latest_df.withColumn(week_column, week_start(panel.date))
    process_available_batches(
        sales_df,
        output_dir,
        make_summary_handler(
            daily_table, weekly_table, week_column, compute_weekly_totals
        ),
    )
    return weekly_table.current().drop(BATCH_COLUMN)
