"""Cold-start forecasts for series with no recent sales history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, get, isnull, lit, when

from panelcast.functions.values import floor_at_zero
from panelcast.operators.lookups import join_lookup
from panelcast.operators.windows import WEEK
from panelcast.panel import Panel
from panelcast.sources.scratch import checkpoint


def forecast_from_peers(
    future: DataFrame, recent_history: DataFrame, panel: Panel
) -> DataFrame:
    """Forecast the future rows of series that have no non-null target in ``recent_history``.

    The forecast is the product of three terms. ``level`` is the family's mean in other stores,
    or the overall mean if ``is_new_family``. ``store_factor`` is the ratio of the store's sales to
    the levels of its families, or 1 if ``is_new_store``. The third is the global weekday factor.
    """
    observed_df = recent_history.dropna(subset=panel.target)
    aggregations = [F.sum(panel.target).alias("total"), count("*").alias("n")]
    series_stats = checkpoint(observed_df.groupBy(*panel.keys).agg(*aggregations))
    family_levels = series_stats.groupBy(panel.family).agg(
        (F.sum("total") / F.sum("n")).alias("level")
    )
    expected = F.sum(col("n") * col("level"))
    store_factors = (
        join_lookup(series_stats, family_levels, [panel.family])
        .groupBy(panel.store)
        .agg(
            when(expected > 0, F.sum("total") / expected)
            .otherwise(1.0)
            .alias("store_factor")
        )
    )
    overall_mean, weekday_factor = _compute_weekday_profile(observed_df, panel)

    cold_start_df = future.join(series_stats, list(panel.keys), "left_anti")
    joined_df = join_lookup(
        join_lookup(cold_start_df, family_levels, [panel.family]),
        store_factors,
        [panel.store],
    )
    components = {
        "is_new_family": isnull("level"),
        "is_new_store": isnull("store_factor"),
        "level": coalesce("level", lit(overall_mean)),
        "store_factor": coalesce("store_factor", lit(1.0)),
    }
    forecast = floor_at_zero(col("level") * col("store_factor") * weekday_factor)
    return joined_df.withColumns(components).select(
        panel.row_id, *panel.row_key, *components, forecast.alias(panel.target)
    )


def _compute_weekday_profile(
    observed_df: DataFrame, panel: Panel
) -> tuple[float, Column]:
    """Return the overall mean and the weekday factor (weekday mean / overall mean, or 1 if undefined)."""
    weekday = F.weekday(panel.date)
    means = dict(
        observed_df.rollup(weekday.alias("dow")).agg(avg(panel.target)).collect()
    )
    overall_mean = means.get(None) or 0.0
    factors = [
        means.get(day, overall_mean) / overall_mean if overall_mean > 0 else 1.0
        for day in range(WEEK)
    ]
    return overall_mean, get(lit(factors), weekday)
