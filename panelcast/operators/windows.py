"""Lags and rolling statistics within a series. All windows exclude the current row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count_if,
    date_sub,
    get,
    lag,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    var_samp,
    when,
    xxhash64,
)

from panelcast.operators.lookups import broadcast_limit
from panelcast.panel import Panel
from panelcast.sources.scratch import checkpoint

# Maps each supported statistic to its label in column names.
STAT_LABELS = {
    "mean": "mean",
    "median": "med",
    "std": "std",
    "min": "min",
    "max": "max",
    "sum": "sum",
}
WEEK = 7

_BITMAP_ROW_BYTES = 24

# Windows of 2 to 13 whole weeks. Pooling more weeks would make the expression too large.
_POOLED_WINDOWS = range(2 * WEEK, 13 * WEEK + 1, WEEK)


@dataclass(frozen=True)
class Trailing:
    """A named feature that computes ``stat`` of ``column`` over the previous ``rows`` rows.

    The result is null unless the window is full and has no nulls. With ``partial``, the available
    non-null values are used instead. The 'lag' statistic is the value ``rows`` rows earlier.
    """

    name: str
    column: str
    stat: str
    rows: int
    partial: bool = False

    def __post_init__(self) -> None:
        if self.stat != "lag":
            get_stat_label(self.stat)
        if self.rows < 1:
            raise ValueError(f"{self.name} must look at least one row back")

    @property
    def is_pooled(self) -> bool:
        """Whether the feature is computed from weekly aggregates, which affects rounding."""
        return (
            not self.partial
            and self.rows in _POOLED_WINDOWS
            and self.stat in ("mean", "std")
        )


def get_stat_label(stat: str) -> str:
    """Return the statistic's column name label, or raise ``ValueError`` if it is unknown."""
    if stat not in STAT_LABELS:
        raise ValueError(
            f"unknown statistic {stat!r}; choose from {', '.join(STAT_LABELS)}"
        )
    return STAT_LABELS[stat]


def lags(column: str, offsets: Iterable[int]) -> list[Trailing]:
    """Build one lag feature per offset, e.g. ``lag_7``."""
    return [Trailing(f"lag_{offset}", column, "lag", offset) for offset in offsets]


def build_rolling_features(
    column: str, window_sizes: Iterable[int], stats: Sequence[str] = ("mean",)
) -> list[Trailing]:
    """Build rolling features, e.g. ``rmean_7`` or ``rstd_28``, requiring a full non-null window."""
    return [
        Trailing(f"r{get_stat_label(stat)}_{window_size}", column, stat, window_size)
        for window_size in window_sizes
        for stat in stats
    ]


def add_trailing_features(
    df: DataFrame,
    panel: Panel,
    features: Sequence[Trailing],
    after: dt.date | Column | None = None,
) -> DataFrame:
    """Add all features using a single shuffle and sort.

    With ``after``, only later rows are returned, and only the history they need is shuffled.
    """
    if after is not None:
        lookback = max((feature.rows for feature in features), default=0)
        features_df = add_trailing_features(
            filter_with_lookback(df, panel, after, lookback), panel, features
        )
        return features_df.filter(col(panel.date) > after)
    helpers = _WindowHelperColumns(panel.series(), features)
    feature_cols = {feature.name: helpers.feature(feature) for feature in features}
    return helpers.attach(df).withColumns(feature_cols).drop(*helpers.names())


def filter_with_lookback(
    df: DataFrame, panel: Panel, after: dt.date | Column, lookback: int
) -> DataFrame:
    """Keep rows later than ``after``, plus at least ``lookback`` preceding rows of their series.

    ``after`` may be a column with one value per series. Lags are row-based, so a date filter alone
    is unsafe for series with gaps. Most series have enough rows within slightly more than
    ``lookback`` days; older history is included only for those that don't.
    """
    date = col(panel.date)
    start = date_sub(lit(after), lookback + lookback // 4 + WEEK)
    recent_df = df.filter(date > start)
    short_series_df = (
        recent_df.groupBy(*panel.keys)
        .agg(
            count_if(date <= after).alias("_earlier"),
            bool_or(date > after).alias("_wanted"),
        )
        .filter((col("_earlier") < lookback) & col("_wanted"))
    )
    return recent_df.unionByName(
        prefilter_by_series(df.filter(date <= start), short_series_df, panel)
    )


def prefilter_by_series(df: DataFrame, keys_df: DataFrame, panel: Panel) -> DataFrame:
    """Filter ``df`` to the series in ``keys_df`` without shuffling it, allowing false positives.

    The key hashes are computed once and stored in a broadcast bitmap with 64 bits per series,
    capped by the broadcast limit. A hash collision only retains an extra series.
    """
    key_hash = xxhash64(*panel.keys)
    hashes_df = checkpoint(keys_df.select(key_hash.alias("_code")).distinct())
    if not (n_series := hashes_df.count()):
        return df.limit(0)
    n_words = lit(
        max(min(n_series, broadcast_limit(df.sparkSession) // _BITMAP_ROW_BYTES), 1)
    )

    def get_word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6), n_words)

    def get_bit_mask(hash_col: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
        )

    stored_hash = col("_code")
    bitmap_df = hashes_df.groupBy(get_word_index(stored_hash).alias("_word")).agg(
        bit_or(get_bit_mask(stored_hash)).alias("_bits")
    )
    is_bit_set = (get_word_index(key_hash) == col("_word")) & (
        get_bit_mask(key_hash).bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap_df), is_bit_set, "semi")


def build_day_range_window(panel: Panel, max_lag: int, min_lag: int) -> WindowSpec:
    """Build a per-series window from ``max_lag`` to ``min_lag`` calendar days before each row."""
    window = Window.partitionBy(*panel.keys).orderBy(unix_date(panel.date))
    return window.rangeBetween(-max_lag, -min_lag)


def build_day_lags(panel: Panel, offsets: Iterable[int]) -> dict[str, Column]:
    """Build calendar-day lags of the target, e.g. ``day_lag_7``. Missing dates yield null."""
    return {
        f"day_lag_{days}": F.max(panel.target).over(
            build_day_range_window(panel, days, days)
        )
        for days in offsets
    }


class _WindowHelperColumns:
    """Intermediate columns shared by a set of trailing features, each computed once.

    Spark re-evaluates a sliding frame for every row, so a 56-row standard deviation costs 56
    updates per row. Whole-week windows instead combine the lagged sums and variances of one 7-row
    frame, using the pairwise formula of Chan, Golub and LeVeque (1979). Unlike running sums of
    squares, this is numerically stable when values are large and nearly constant.
    """

    _FRAME, _SHIFTED, _POOLED = range(3)

    def __init__(self, series: WindowSpec, features: Sequence[Trailing]) -> None:
        self._series = series
        self._medians = {(f.column, f.rows) for f in features if f.stat == "median"}
        self._layers: list[dict[str, Column]] = [{}, {}, {}]

    def feature(self, feature: Trailing) -> Column:
        """Build the feature expression and register its helper columns for ``attach``."""
        column = feature.column
        stat = feature.stat
        window_size = feature.rows
        if stat == "lag":
            return self._share(
                self._FRAME,
                f"lag{window_size}_{column}",
                lambda: lag(column, window_size).over(self._series),
            )
        if stat in ("median", "min", "max") and (column, window_size) in self._medians:
            return self._from_sorted(feature)
        if feature.partial:
            return self._over_known(column, stat, window_size)
        if feature.is_pooled:
            pooled_fn = self._pooled_mean if stat == "mean" else self._pooled_std
            return pooled_fn(column, window_size // WEEK)
        return self._if_complete(column, stat, window_size)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the helper columns; each layer depends only on earlier layers."""
        return reduce(DataFrame.withColumns, filter(None, self._layers), df)

    def names(self) -> list[str]:
        """Return the names of all helper columns."""
        return [name for layer in self._layers for name in layer]

    def _share(self, layer: int, name: str, build_expr: Callable[[], Column]) -> Column:
        if f"_{name}" not in self._layers[layer]:
            self._layers[layer][f"_{name}"] = build_expr()
        return col(f"_{name}")

    def _frame(
        self, agg_fn: Callable[[str], Column], column: str, window_size: int
    ) -> Column:
        return self._share(
            self._FRAME,
            f"{agg_fn.__name__}{window_size}_{column}",
            lambda: agg_fn(column).over(self._series.rowsBetween(-window_size, -1)),
        )

    def _if_complete(self, column: str, stat: str, window_size: int) -> Column:
        is_complete = self._frame(F.count, column, window_size) == window_size
        return when(is_complete, self._over_known(column, stat, window_size))

    def _over_known(self, column: str, stat: str, window_size: int) -> Column:
        if stat == "mean":
            total = self._frame(F.sum, column, window_size)
            count = self._frame(F.count, column, window_size)
            return try_divide(total, count)
        if stat == "std":
            return sqrt(self._frame(var_samp, column, window_size))
        return self._frame(
            {"sum": F.sum, "min": F.min, "max": F.max}[stat], column, window_size
        )

    def _from_sorted(self, feature: Trailing) -> Column:
        """Compute the median, min or max from a shared sorted array of the window's values."""
        column, window_size = feature.column, feature.rows
        non_null_values = self._frame(collect_list, column, window_size)
        sorted_values = self._share(
            self._SHIFTED,
            f"sorted{window_size}_{column}",
            lambda: sort_array(non_null_values),
        )
        count = size(sorted_values)
        if feature.stat == "median":
            lower = shiftright(count - 1, 1)
            upper = shiftright(count, 1)
            result = (
                get(sorted_values, lower).cast("double") + get(sorted_values, upper)
            ) / 2
        else:
            result = get(sorted_values, 0 if feature.stat == "min" else count - 1)
        return result if feature.partial else when(count == window_size, result)

    def _weekly(self, name: str, weekly_stat: Column, weeks: int) -> list[Column]:
        """Return a statistic for each of the previous ``weeks`` 7-row blocks, most recent first."""
        return [weekly_stat] + [
            self._share(
                self._SHIFTED,
                f"week{week}_{name}",
                lambda week=week: lag(weekly_stat, WEEK * week).over(self._series),
            )
            for week in range(1, weeks)
        ]

    def _weekly_totals(self, column: str, weeks: int) -> list[Column]:
        return self._weekly(
            f"total_{column}", self._if_complete(column, "sum", WEEK), weeks
        )

    def _pooled_mean(self, column: str, weeks: int) -> Column:
        return self._share(
            self._POOLED,
            f"mean{weeks}_{column}",
            lambda: reduce(add, self._weekly_totals(column, weeks)) / (WEEK * weeks),
        )

    def _pooled_std(self, column: str, weeks: int) -> Column:
        variances = self._weekly(
            f"var_{column}", self._frame(var_samp, column, WEEK), weeks
        )
        # Subtract the latest week's total so that equal totals cancel exactly at any magnitude.
        latest_total, *earlier_totals = self._weekly_totals(column, weeks)
        deltas = [(total - latest_total).cast("double") for total in earlier_totals]
        delta_sum = self._share(
            self._POOLED, f"drift{weeks}_{column}", lambda: reduce(add, deltas)
        )
        ss_within = (WEEK - 1) * reduce(add, variances)
        ss_between = (
            reduce(add, [delta * delta for delta in deltas])
            - delta_sum * delta_sum / weeks
        ) / WEEK
        return sqrt((ss_within + ss_between) / (WEEK * weeks - 1))
