"""Streaming monitors for sales anomalies, late deliveries and daily forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, desc, lit, stddev_samp

from panelcast.functions.blending import prediction_column
from panelcast.functions.metrics import build_metric_columns
from panelcast.functions.values import to_indicator, zscore
from panelcast.operators.feed import build_date_filter
from panelcast.operators.lookups import broadcast_if_small
from panelcast.operators.ordering import get_top_k
from panelcast.operators.scoring import REPORT_METRICS
from panelcast.panel import Panel
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.sources.tables import DELIVERY_ID_COLUMN, RECEIVED_AT_COLUMN
from panelcast.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    make_summary_handler,
    build_panel_schema,
    read_feed,
    read_stream,
)

RECENT_STATS_ROWS = 28


def stream_sales_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    threshold: float = 3.0,
) -> DataFrame:
    """Emit an alert for each delivered sales value whose absolute z-score exceeds ``threshold``.

    Each series' baseline is computed from its recent history and persisted on the first run, so
    neither new data nor a restart changes it. Duplicate deliveries produce a single alert.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("sales_alerts")
    baseline_table = AppendOnlyTable(spark, f"{output_dir}/levels")
    baseline_table.append(_compute_recent_stats(run.history, panel), name="history")
    baseline_df = broadcast_if_small(baseline_table.read())
    alerts_table = AppendOnlyTable(spark, f"{output_dir}/table")
    score = zscore(col(panel.target), col("level_mean"), col("level_std"))
    delivery_columns = [DELIVERY_ID_COLUMN, *panel.row_key, panel.target]
    alert_columns = [
        *delivery_columns,
        "level_mean",
        "level_std",
        score.alias("zscore"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outliers_df = batch_df.join(baseline_df, list(panel.keys)).filter(
            F.abs(score) > threshold
        )
        alerts_table.append(outliers_df.select(*alert_columns), str(batch_id))

    process_available_batches(
        deduplicate_stream(read_feed(run).select(*delivery_columns)),
        output_dir,
        process_batch,
    )
    return alerts_table.read()


def stream_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    grace_days: int = 1,
) -> DataFrame:
    """Track total deliveries, late deliveries and the maximum delay per store and arrival date."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("late_deliveries")
    keys = [panel.store, "received_date"]
    table = ChangeLog(spark, f"{output_dir}/table", keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delay = datediff("received_date", panel.date)
        is_late = to_indicator(delay > grace_days)
        metrics = {"n_deliveries": lit(1), "n_late": is_late, "max_delay_days": delay}
        metrics_df = batch_df.withColumns(metrics).select(*keys, *metrics)
        if table.numbers():
            metrics_df = metrics_df.union(
                table.current(build_date_filter(batch_df, "received_date")).drop(
                    BATCH_COLUMN
                )
            )
        aggregates = [
            agg_fn(name).alias(name)
            for agg_fn, name in zip((F.sum, F.sum, F.max), metrics)
        ]
        table.append(metrics_df.groupBy(*keys).agg(*aggregates), batch_id)

    received_date = col(RECEIVED_AT_COLUMN).cast("date").alias("received_date")
    deliveries_df = (
        read_feed(run)
        .select(DELIVERY_ID_COLUMN, panel.store, panel.date, received_date)
        .dropna()
    )
    process_available_batches(
        deduplicate_stream(deliveries_df), output_dir, process_batch
    )
    return table.current().drop(BATCH_COLUMN)


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Track the blend's daily error as predictions and actual sales arrive on two streams.

    An unmatched prediction or actual stays in the state store until its counterpart arrives. Rows
    are matched by aggregating on id rather than by a stream-stream join, to also remove duplicates.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    data_settings = run.settings.data
    output_dir = run.output("forecast_accuracy")
    members_ddl = ", ".join(
        f"{prediction_column(m)} double" for m in run.settings.blend.members
    )
    member_predictions_df = read_stream(
        run, data_settings.predictions_path, f"{panel.row_id} bigint, {members_ddl}"
    )
    sales_df = read_stream(run, data_settings.train_path, build_panel_schema(panel))
    predictions_df = member_predictions_df.select(
        panel.row_id, run.blend.alias("p")
    ).dropna()
    actuals_df = sales_df.select(panel.row_id, panel.date, panel.target).dropna()
    combined_df = actuals_df.unionByName(predictions_df, allowMissingColumns=True)

    def compute_daily_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(panel.date).agg(
            *build_metric_columns(panel.target, "p", *REPORT_METRICS)
        )

    pairs_table = ChangeLog(spark, f"{output_dir}/pairs", [panel.date, panel.row_id])
    metrics_table = ChangeLog(spark, f"{output_dir}/table", [panel.date])
    aggregates = [F.max(name).alias(name) for name in (panel.date, panel.target, "p")]
    pairs_df = combined_df.groupBy(panel.row_id).agg(*aggregates).dropna()
    process_available_batches(
        pairs_df,
        output_dir,
        make_summary_handler(
            pairs_table, metrics_table, panel.date, compute_daily_metrics
        ),
    )
    return metrics_table.current().drop(BATCH_COLUMN)


def _compute_recent_stats(history_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the recent mean and standard deviation of each series with at least two recent non-null values."""
    recent_df = get_top_k(
        history_df, panel.keys, [desc(panel.date)], RECENT_STATS_ROWS, "_age"
    )
    stats_df = recent_df.groupBy(*panel.keys).agg(
        avg(panel.target).alias("level_mean"),
        stddev_samp(panel.target).alias("level_std"),
    )
    return stats_df.dropna(subset="level_std")
