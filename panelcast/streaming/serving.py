"""Streaming jobs for incremental feature updates and model scoring."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    get,
    sort_array,
    struct,
    when,
)

from panelcast.functions.arrays import array_mean, array_std, array_sum
from panelcast.models.fitting import Model, is_saved
from panelcast.models.multi_step import DirectForecaster
from panelcast.operators.features import get_promotion_count
from panelcast.operators.feed import add_null_delivery_columns, get_latest_deliveries
from panelcast.operators.ordering import get_top_k
from panelcast.operators.windows import prefilter_by_series
from panelcast.panel import Panel
from panelcast.plans.members import StaleModelError
from panelcast.plans.training import get_boosting_params
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.stored import BATCH_COLUMN, AppendOnlyTable, ChangeLog
from panelcast.sources.tables import DELIVERY_ID_COLUMN, RECEIVED_AT_COLUMN
from panelcast.streaming.runner import (
    BEFORE_FIRST_BATCH,
    process_available_batches,
    build_panel_schema,
    read_feed,
    read_stream,
)

# The longest window used by the next-day features. Dates are never deleted, so a date that has
# left a series' window can't re-enter it, and older rows don't need to be retained.
TAIL_ROWS = 28


def stream_next_day_features(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Incrementally update the lag and rolling features for each series' next forecast.

    The table is initialized from the history. Each series stores only its features and most recent
    rows, so an update never rescans the history and writes only the series present in the batch.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("next_day_features")
    table = ChangeLog(spark, f"{output_dir}/table", panel.keys)
    if not table.numbers():
        table.append(
            _featured(_collect_tails(add_null_delivery_columns(run.history), panel)),
            BEFORE_FIRST_BATCH,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(_collect_tails(batch_df, panel))
        existing_df = table.current(
            lambda df: prefilter_by_series(df, incoming_df, panel)
        )
        combined_df = existing_df.select(*incoming_df.columns).union(incoming_df)
        sorted_entries = sort_array(flatten(collect_list("tail")), asc=False)
        merged_df = combined_df.groupBy(*panel.keys).agg(sorted_entries.alias("tail"))
        table.append(
            _featured(merged_df.withColumn("tail", _deduplicate_by_date(col("tail")))),
            batch_id,
        )

    process_available_batches(
        get_latest_deliveries(read_feed(run), panel), output_dir, process_batch
    )
    return table.current().drop("tail", BATCH_COLUMN)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Forecast future rows with a saved model as they arrive.

    The model is trained on the first run and uses only sales lagged by at least one horizon, so no
    row depends on another future row and batch boundaries can't affect a forecast. The result
    includes ``batch_sales``, the equivalent non-streaming forecast, for validation. Raises
    ``StaleModelError`` if the saved model has a different horizon or panel configuration.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    output_dir = run.output("streamed_forecasts")
    forecaster = DirectForecaster(
        run.history, run.holidays, panel, run.settings.data.holdout_days
    )
    model_path = f"{output_dir}/model"
    provenance = {"horizon": forecaster.horizon, **asdict(panel)}
    if not is_saved(spark, model_path):
        replace(forecaster.fit(get_boosting_params(run)), provenance=provenance).save(
            spark, model_path
        )
    model = Model.load(spark, model_path)
    if changed_keys := ", ".join(files.find_changed_keys(model.provenance, provenance)):
        raise StaleModelError(
            f"{model_path} learned under other settings of {changed_keys}"
        )

    def forecast(future_df: DataFrame) -> DataFrame:
        output_columns = [
            panel.row_id,
            panel.date,
            f"day_lag_{forecaster.horizon}",
            panel.target,
        ]
        filtered_forecaster = replace(
            forecaster, history=prefilter_by_series(run.history, future_df, panel)
        )
        return filtered_forecaster.forecast(model, future_df).select(*output_columns)

    table = AppendOnlyTable(spark, f"{output_dir}/table")
    stream_df = read_stream(run, run.settings.data.test_path, build_panel_schema(panel))
    process_available_batches(
        stream_df,
        output_dir,
        lambda batch_df, batch_id: table.append(forecast(batch_df), str(batch_id)),
    )
    offline_df = forecast(run.future)
    reference_df = offline_df.select(
        panel.row_id, col(panel.target).alias(f"batch_{panel.target}")
    )
    return table.read(offline_df.schema).join(reference_df, panel.row_id, "left")


def _collect_tails(df: DataFrame, panel: Panel) -> DataFrame:
    """Collect each series' most recent rows into the array column ``tail``, newest first."""
    entry = struct(
        col(panel.date).alias("date"),
        RECEIVED_AT_COLUMN,
        DELIVERY_ID_COLUMN,
        col(panel.target).alias("value"),
        get_promotion_count(panel).alias("promotions"),
    )
    recent_df = get_top_k(df, panel.keys, [desc(panel.date)], TAIL_ROWS, "_age")
    tail = sort_array(collect_list(entry), asc=False)
    return recent_df.groupBy(*panel.keys).agg(tail.alias("tail"))


def _deduplicate_by_date(entries: Column) -> Column:
    """Keep the latest delivery per date, up to ``TAIL_ROWS`` dates. Input must be sorted newest first."""
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~entry.date.eqNullSafe(get(entries, index - 1).date),
    )
    return F.slice(deduplicated, 1, TAIL_ROWS)


def _featured(tails_df: DataFrame) -> DataFrame:
    values = col("tail.value")

    def get_window(size: int) -> Column:
        return when(F.size(values) >= size, F.slice(values, 1, size))

    return tails_df.withColumns(
        {
            "last_date": col("tail")[0].date,
            "lag_1": get(values, 0),
            "lag_7": get(values, 6),
            "rmean_7": array_mean(get_window(7)),
            "rstd_7": array_std(get_window(7)),
            "rmean_28": array_mean(get_window(28)),
            "onpromotion_rsum7": array_sum(F.slice("tail.promotions", 1, 7)).cast(
                "bigint"
            ),
        }
    )
