"""Data quality and profiling reports to review before training on a panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    stddev_pop,
    trunc,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from panelcast.functions.metrics import round_for_ranking
from panelcast.functions.values import to_indicator, explode_variants
from panelcast.operators.covariates import add_holiday_flags, add_oil_price
from panelcast.operators.lookups import join_lookup
from panelcast.operators.splits import IS_FUTURE
from panelcast.operators.windows import (
    Trailing,
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.panel import Panel
from panelcast.settings import FeatureSpec
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import OIL_PRICE_COLUMN

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# ADI and CV^2 thresholds for demand classification, from Syntetos, Boylan and Croston (2005).
_RARE_SALES, _UNEVEN_SALES = 1.32, 0.49


def audit_series_quality(df: DataFrame, panel: Panel) -> DataFrame:
    """Report each series' date range, gaps, null, negative and zero counts, and longest zero run."""
    date = col(panel.date)
    target = col(panel.target)
    series_window = panel.series()
    position = col("_position")
    last_nonzero = F.max(when(target.eqNullSafe(0), 0).otherwise(position))
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = coalesce(datediff(date, lag(date).over(series_window)) - 1, lit(0))
    return (
        df.withColumns({"_position": row_number().over(series_window), "_gap": gap})
        .withColumn("_zero_run", position - last_nonzero.over(cumulative_window))
        .groupBy(*panel.keys)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count("*").alias("n_rows"),
            F.sum("_gap").alias("n_missing_days"),
            F.max("_gap").cast("bigint").alias("longest_gap"),
            count_if(target.isNull()).alias("n_null"),
            count_if(target < 0).alias("n_negative"),
            count_if(target == 0).alias("n_zero"),
            F.max("_zero_run").cast("bigint").alias("longest_zero_run"),
        )
    )


def classify_demand_patterns(df: DataFrame, panel: Panel) -> DataFrame:
    """Classify each series by demand frequency and variability.

    ``days_per_sale`` is the average demand interval (ADI): non-null days per day with sales.
    ``squared_variation`` is the squared coefficient of variation (CV^2) of positive sales.
    A series with no sales is labeled 'dead'.
    """
    positive_sales = when(col(panel.target) > 0, col(panel.target))
    series_stats = df.groupBy(*panel.keys).agg(
        count(positive_sales).alias("n_selling_days"),
        try_divide(count(panel.target), count(positive_sales)).alias("days_per_sale"),
        try_divide(var_pop(positive_sales), avg(positive_sales) ** 2).alias(
            "squared_variation"
        ),
    )
    is_high_adi = round_for_ranking("days_per_sale") >= _RARE_SALES
    is_high_cv2 = round_for_ranking("squared_variation") >= _UNEVEN_SALES
    pattern = (
        when(col("n_selling_days") == 0, "dead")
        .when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
    )
    return series_stats.withColumn("pattern", pattern)


def find_store_outages(
    df: DataFrame, panel: Panel, end_date: dt.date, baseline_days: int = 28
) -> DataFrame:
    """Return one row per store and run of days without sales, from its first sale to ``end_date``.

    Missing days, nulls and zeros all count as no sales. ``missed_sales`` estimates lost sales from
    the store's mean over the last ``baseline_days`` selling days before the outage.
    """
    date = col(panel.date)
    store_window = Window.partitionBy(panel.store).orderBy(panel.date)
    next_sale_date = lead(date).over(store_window)
    selling_days = (
        df.filter(col(panel.target) > 0)
        .groupBy(panel.store, panel.date)
        .agg(F.sum(panel.target).alias("_total"))
    )
    outages = selling_days.select(
        panel.store,
        date_add(date, 1).alias("first_date"),
        coalesce(date_sub(next_sale_date, 1), lit(end_date)).alias("last_date"),
        next_sale_date.isNull().alias("is_ongoing"),
        avg("_total")
        .over(store_window.rowsBetween(1 - baseline_days, 0))
        .alias("_usual"),
    )
    n_days = datediff("last_date", "first_date") + 1
    metrics = {"n_days": n_days, "missed_sales": n_days * col("_usual")}
    return outages.filter(n_days > 0).withColumns(metrics).drop("_usual")


def audit_future_coverage(combined_df: DataFrame, panel: Panel) -> DataFrame:
    """Label each series in a ``union_history_and_future`` result as new, ended or continuing.

    ``unseen_store`` and ``unseen_family`` flag stores and families that never appear in the history.
    """
    is_future = col(IS_FUTURE)
    series_stats = checkpoint(
        combined_df.groupBy(*panel.keys).agg(
            count_if(~is_future).alias("n_history"),
            count_if(is_future).alias("n_future"),
            F.max(when(~is_future, col(panel.date))).alias("last_history_date"),
        )
    )
    is_new = col("n_history") == 0
    status = (
        when(is_new, "new").when(col("n_future") == 0, "ended").otherwise("continuing")
    )
    flags = {"unseen_store": panel.store, "unseen_family": panel.family}
    report = series_stats.withColumn("status", status)
    for name, column in flags.items():
        unseen_flags = series_stats.groupBy(column).agg(bool_and(is_new).alias(name))
        report = join_lookup(report, unseen_flags, [column])
    return report.select(*series_stats.columns, "status", *flags)


def count_incomplete_reasons(
    df: DataFrame, oil: DataFrame, panel: Panel, spec: FeatureSpec
) -> DataFrame:
    """Count each family's usable training rows and its incomplete rows by reason."""
    largest_window = sorted(spec.rolling_windows)[-1:]
    required_features = lags(panel.target, spec.lags) + build_rolling_features(
        panel.target, largest_window
    )
    lookback = max((feature.rows for feature in required_features), default=0)
    has_null_feature = reduce(
        or_, [isnull(feature.name) for feature in required_features], lit(False)
    )
    reason = (
        when(isnull(panel.target), "no_sales")
        .when(isnull(OIL_PRICE_COLUMN) & lit(spec.use_oil), "no_oil")
        .when(col("_position") <= lookback, "short_history")
        .when(has_null_feature, "null_in_history")
        .otherwise("usable")
    )
    numbered_df = df.withColumn("_position", row_number().over(panel.series()))
    counts = (
        add_oil_price(
            add_trailing_features(numbered_df, panel, required_features),
            oil,
            panel.date,
        )
        .groupBy(panel.family, reason.alias("reason"))
        .agg(count("*").alias("n_rows"))
    )
    family_row_count = F.sum("n_rows").over(Window.partitionBy(panel.family))
    return counts.withColumn("share", col("n_rows") / family_row_count)


def compute_serving_skew(
    training_df: DataFrame,
    serving_df: DataFrame,
    panel: Panel,
    origin: dt.date,
    features: Sequence[str],
) -> DataFrame:
    """Measure training-serving skew for each feature.

    Both inputs must contain the same rows, dated after ``origin``, with no missing features.
    ``first_day_changed`` counts days from the origin, and is null for a feature that never differs.
    """
    values = array(*[col(name).cast("double") for name in features])
    joined_df = training_df.select(*panel.row_key, values.alias("_trained")).join(
        serving_df.select(*panel.row_key, values.alias("_served")), panel.row_key
    )
    unpivoted_df = joined_df.withColumn("feature", lit(list(features))).select(
        datediff(panel.date, lit(origin)).alias("_ahead"),
        inline(arrays_zip("feature", "_trained", "_served")),
    )
    shift = col("_served") - col("_trained")
    # Use a tolerance to ignore floating-point differences caused by summation order.
    is_changed = F.abs(shift) > 1e-9 * (1 + F.abs("_trained"))
    return unpivoted_df.groupBy("feature").agg(
        count("*").alias("n_rows"),
        count_if(is_changed).alias("n_changed"),
        F.min(when(is_changed, col("_ahead"))).alias("first_day_changed"),
        avg(shift).alias("mean_shift"),
    )


def estimate_monthly_activity(df: DataFrame, panel: Panel) -> DataFrame:
    """Estimate monthly distinct counts of selling series, selling stores and promoted series.

    HyperLogLog sketches have a fixed size, so only one per task and month is shuffled.
    """

    def approx_distinct(key_columns: Sequence[str], activity_column: str) -> Column:
        key_hash = when(col(activity_column) > 0, xxhash64(*key_columns))
        return hll_sketch_estimate(hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K))

    return df.groupBy(trunc(panel.date, "month").alias("month_start")).agg(
        count("*").alias("n_rows"),
        approx_distinct(panel.keys, panel.target).alias("n_selling_series"),
        approx_distinct([panel.store], panel.target).alias("n_selling_stores"),
        approx_distinct(panel.keys, panel.promotion).alias("n_promoted_series"),
    )


def compute_event_lift(
    df: DataFrame, holidays: DataFrame, panel: Panel, window: int = 28
) -> DataFrame:
    """Compute the ratio of sales to each series' trailing mean by family, promotion and holiday flag."""
    baseline_df = add_trailing_features(
        df, panel, [Trailing("_level", panel.target, "mean", window)]
    )
    totals = (
        add_holiday_flags(
            baseline_df.dropna(subset=[panel.target, "_level"]), holidays, panel.date
        )
        .groupBy(
            panel.family,
            to_indicator(col(panel.promotion) > 0).alias("is_promoted"),
            "is_holiday",
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(panel.target).alias("total_sales"),
            F.sum("_level").alias("total_level"),
        )
    )
    level = col("total_level")
    return totals.withColumn("lift", when(level > 1e-9, col("total_sales") / level))


def compute_correlations(
    df: DataFrame, group: str, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target per group; null if either is constant."""
    summaries = []
    for feature in features:
        both_non_null = col(feature).isNotNull() & col(target).isNotNull()
        x, y = (
            when(both_non_null, col(name).cast("double")) for name in (feature, target)
        )
        # Comparing min and max is exact, whereas a constant's variance merged across partitions may not be 0.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        summaries.append(
            {
                "feature": feature,
                "n_rows": count(x),
                "correlation": when(both_vary, pearson),
            }
        )
    return df.groupBy(group).agg(explode_variants(summaries))
