"""Operators for the store sales feed, which contains duplicates, late-arriving rows and corrections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    get,
    inline,
    isnull,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from panelcast.functions.arrays import array_mean, array_std
from panelcast.operators.lookups import broadcast_if_small
from panelcast.operators.ordering import get_latest_rows
from panelcast.operators.splits import get_forecast_origin
from panelcast.operators.windows import (
    Trailing,
    add_trailing_features,
    prefilter_by_series,
    filter_with_lookback,
)
from panelcast.panel import Panel
from panelcast.sources.tables import DELIVERY_ID_COLUMN, RECEIVED_AT_COLUMN

DELIVERY_ORDER = (RECEIVED_AT_COLUMN, DELIVERY_ID_COLUMN)


def has_key(panel: Panel) -> Column:
    """Return a predicate that is true when a delivery's series keys and date are all non-null."""
    return reduce(and_, [col(name).isNotNull() for name in panel.row_key])


def get_latest_deliveries(feed: DataFrame, panel: Panel) -> DataFrame:
    """Return the latest delivery for each series and date, breaking ties by highest delivery ID.

    Map-side aggregation prevents heavily duplicated keys from causing skew. It also works
    incrementally: applying it to a previous result plus new deliveries matches a full recompute.
    """
    valid_df = feed.filter(has_key(panel)).select(
        *panel.row_key, *feed.drop(*panel.row_key).columns
    )
    return get_latest_rows(valid_df, panel.row_key, DELIVERY_ORDER)


def add_null_delivery_columns(history: DataFrame) -> DataFrame:
    """Add null delivery columns to the history. Nulls sort lowest, so any delivery takes precedence."""
    null = lit(None)
    return history.withColumns(
        {
            RECEIVED_AT_COLUMN: null.cast("timestamp_ntz"),
            DELIVERY_ID_COLUMN: null.cast("bigint"),
        }
    )


def build_date_filter(
    updates: DataFrame, date: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a pushdown filter on the distinct dates in ``updates``, which are few enough to collect."""
    date_literals = ", ".join(
        f"DATE'{row[0]}'" for row in updates.select(date).distinct().collect()
    )
    return lambda df: df.filter(f"`{date}` IN ({date_literals or 'NULL'})")


def drop_superseded(
    delivered: DataFrame, stored: DataFrame, panel: Panel, keep_replays: bool = True
) -> DataFrame:
    """Drop deliveries older than the stored version, and equal ones too unless ``keep_replays`` is set."""
    versions_df = stored.filter(col(DELIVERY_ID_COLUMN).isNotNull())
    versions_df = versions_df.select(
        *panel.row_key, struct(*DELIVERY_ORDER).alias("_stored")
    )
    version = struct(*DELIVERY_ORDER)
    stored_version = col("_stored")
    is_current = stored_version.isNull() | (
        version >= stored_version if keep_replays else version > stored_version
    )
    return (
        delivered.join(versions_df, panel.row_key, "left")
        .filter(is_current)
        .drop("_stored")
    )


def merge_deliveries(
    stored: DataFrame, delivered: DataFrame, panel: Panel
) -> DataFrame:
    """Return the rows to upsert into ``stored`` for the latest deliveries, each with an ``outcome``.

    An 'updated' row keeps its ID and takes the delivered values, including nulls. A delivery with
    no matching stored row is 'inserted'.
    """
    columns = [name for name in stored.columns if name != "outcome"]
    value_columns = [name for name in columns if name not in panel.row_key]
    old, new = col("_old"), col("_new")
    joined_df = stored.select(
        *panel.row_key, struct(*value_columns).alias("_old")
    ).join(
        delivered.select(*panel.row_key, struct(*value_columns).alias("_new")),
        panel.row_key,
        "right",
    )
    merged_columns = {name: new[name] for name in value_columns}
    merged_columns[panel.row_id] = coalesce(old, new)[panel.row_id]
    outcome = when(old.isNull(), "inserted").otherwise("updated")
    return joined_df.withColumns(merged_columns).select(
        *columns, outcome.alias("outcome")
    )


def recompute_affected_features(
    stored: DataFrame, delivered: DataFrame, panel: Panel, features: Sequence[Trailing]
) -> DataFrame:
    """Recompute features for each series in ``delivered``, from its earliest delivered date onward.

    Series without deliveries are skipped, as are rows well before their series' earliest
    delivered date.
    """
    columns = [*panel.row_key, panel.target, *DELIVERY_ORDER]
    last_unchanged_date = date_sub(F.min(panel.date), 1).alias("_unchanged")
    cutoffs = broadcast_if_small(
        delivered.groupBy(*panel.keys).agg(last_unchanged_date)
    )
    affected_df = prefilter_by_series(stored.select(*columns), delivered, panel)
    combined_df = affected_df.union(delivered.select(*columns)).join(
        cutoffs, list(panel.keys)
    )
    lookback = max((feature.rows for feature in features), default=0)
    input_df = filter_with_lookback(
        combined_df, panel, col("_unchanged"), lookback
    ).repartition(*panel.keys)
    features_df = add_trailing_features(
        get_latest_rows(input_df, panel.row_key, DELIVERY_ORDER), panel, features
    )
    changed_df = features_df.filter(col(panel.date) > col("_unchanged"))
    return changed_df.select(*columns, *[feature.name for feature in features])


def build_point_in_time_features(
    query_df: DataFrame,
    history: DataFrame,
    feed: DataFrame,
    panel: Panel,
    features: Sequence[Trailing],
) -> DataFrame:
    """Compute lags, means and standard deviations for each query row from data received by its date.

    ``last_date`` is the latest earlier date available at that time. Deliveries are first deduplicated
    by sales date and arrival date, so series size is bounded by the date range. Each series is then
    collected into one array of record versions, each valid from its arrival until it is superseded.
    """
    lookback = max((feature.rows for feature in features), default=1)
    deliveries = feed.filter(has_key(panel)).select(
        *panel.row_key,
        panel.target,
        *DELIVERY_ORDER,
        to_date(RECEIVED_AT_COLUMN).alias("_from"),
    )
    deliveries = get_latest_rows(
        deliveries, [*panel.row_key, "_from"], DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)
    query_keys = query_df.select(
        *panel.row_key, struct(panel.row_id, panel.date).alias("_asked")
    )
    combined_df = history.select(*panel.row_key, panel.target).unionByName(
        query_keys, True
    )
    input_df = filter_with_lookback(
        combined_df, panel, get_forecast_origin(query_df, panel.date), lookback
    )

    version_window = Window.partitionBy(*panel.row_key).orderBy(
        isnull("_asked"), "_from"
    )
    version = struct(panel.date, "_from", "_until", panel.target)
    series_df = (
        input_df.unionByName(deliveries, allowMissingColumns=True)
        .repartition(*panel.keys)
        .withColumn("_until", lead("_from").over(version_window))
        .groupBy(*panel.keys)
        .agg(
            collect_list("_asked").alias("_asked"),
            sort_array(collect_list(when(isnull("_asked"), version)), False).alias(
                "_all"
            ),
        )
    )

    def is_valid_at_query_date(version: Column) -> Column:
        query_date = col(panel.date)
        has_arrived = version["_from"] <= query_date
        is_superseded = version["_until"] <= query_date
        is_valid = coalesce(has_arrived, lit(True)) & ~coalesce(
            is_superseded, lit(False)
        )
        return (version[panel.date] < query_date) & is_valid

    def compute_feature(feature: Trailing) -> Column:
        values = col("_view")[panel.target]
        if feature.stat == "lag":
            return get(values, feature.rows - 1)
        window = when(size(values) >= feature.rows, F.slice(values, 1, feature.rows))
        return {"mean": array_mean, "std": array_std}[feature.stat](window)

    exploded_df = series_df.select("*", inline("_asked"))
    return exploded_df.withColumn(
        "_view", F.slice(F.filter("_all", is_valid_at_query_date), 1, lookback)
    ).select(
        panel.row_id,
        *panel.row_key,
        get("_view", 0)[panel.date].alias("last_date"),
        *[compute_feature(feature).alias(feature.name) for feature in features],
    )
