"""Time-ordered target encoding for categories of any cardinality.

Implements the ordered target statistics of Prokhorenkova et al. (2018), ordered by date. Each row is
encoded from the training rows dated strictly before it; ``prior`` is their mean target, or 0 if
there are none. The encoding is (s + w * prior) / (n + w), where n counts the earlier rows with the
same category value, s sums their targets and w is ``prior_weight``. Unseen values fall back to the
prior, no value is dropped or merged, and targets from the same date or later, including the row's
own, cannot leak into its encoding.

With ``nested_priors``, a child category is smoothed towards its parent's encoding instead of the
global mean, so a new series starts at the level of its family.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_add,
    inline,
    least,
    lit,
    struct,
    try_divide,
    unix_micros,
    zeroifnull,
)

from panelcast.operators.lookups import Lookup, broadcast_limit, join_by_date
from panelcast.operators.slices import spread
from panelcast.operators.splits import last_day
from panelcast.panel import Panel
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.threads import map_concurrently

PRIOR = "prior"

# Maps each category name to its source columns.
Categories = Mapping[str, Sequence[str]]

_VALUE = "_category_value"
_DAY = "_category_day"
_COUNT = "_past_count"
_SUM = "_past_sum"

# Estimated size of one (value, day) aggregate row in a lookup table.
_LOOKUP_ROW_BYTES = 80


def statistic_column(category: str) -> str:
    """Return the name of a category's encoding column."""
    return f"{category}_stat"


def get_past_row_count(category: str) -> Column:
    """Return the number of targets used in a category's encoding. Requires ``with_past`` output."""
    return zeroifnull(_get_past_column_names(category)[_COUNT])


def exceeds_broadcast_limit(daily_df: DataFrame) -> bool:
    """Estimate whether a lookup with one aggregate per input row exceeds the broadcast limit."""
    return daily_df.count() * _LOOKUP_ROW_BYTES > broadcast_limit(daily_df.sparkSession)


@dataclass(frozen=True)
class TargetStatistics:
    """Training target counts and sums for each category, by (value, day) and by value.

    Both use map-side aggregation, so skewed values are safe: a task holds only one row per day
    for each value. ``panel`` specifies the date column and the keys that identify a row.
    """

    categories: Categories
    panel: Panel
    last_day: dt.date
    daily: Mapping[str, DataFrame]
    totals: Mapping[str, DataFrame]
    by_day: DataFrame
    prior_weight: float = 1.0
    nested_priors: bool = False

    def __post_init__(self) -> None:
        if not self.prior_weight > 0:
            raise ValueError(f"prior_weight must be above 0, not {self.prior_weight}")

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        categories: Categories,
        label: str,
        panel: Panel = Panel(),
        prior_weight: float = 1.0,
        nested_priors: bool = False,
    ) -> TargetStatistics:
        """Fit on labeled rows. Category values are matched exactly, and null is a valid value."""
        if not categories or not all(categories.values()):
            raise ValueError(
                "target statistics need categories of at least one column each"
            )
        labeled_df = rows.dropna(subset=[label, panel.date])

        def aggregate_daily(columns: Sequence[str]) -> DataFrame:
            keyed_df = labeled_df.select(struct(*columns), panel.date, label).toDF(
                _VALUE, _DAY, _SUM
            )
            if _is_within_series(columns, panel):
                # Map-side aggregation gains nothing here, so share one shuffle across both steps.
                keyed_df = spread(keyed_df, [_VALUE], labeled_df.count())
            total = F.sum(col(_SUM).cast("double"))
            daily_df = keyed_df.groupBy(_VALUE, _DAY).agg(
                F.count("*").alias(_COUNT), total.alias(_SUM)
            )
            array_cols = [
                collect_list(name).alias(name) for name in (_DAY, _COUNT, _SUM)
            ]
            packed_df = checkpoint(daily_df.groupBy(_VALUE).agg(*array_cols))
            return packed_df.select(_VALUE, inline(arrays_zip(_DAY, _COUNT, _SUM)))

        daily_dfs = map_concurrently(
            rows.sparkSession, aggregate_daily, [*categories.values()]
        )
        daily = dict(zip(categories, daily_dfs, strict=True))
        totals = {
            name: df.groupBy(_VALUE).agg(*_build_sum_aggregates())
            for name, df in daily.items()
        }
        by_day = checkpoint(daily_dfs[0].groupBy(_DAY).agg(*_build_sum_aggregates()))
        max_date = last_day(by_day, _DAY)
        return cls(
            categories,
            panel,
            max_date,
            daily,
            totals,
            by_day,
            prior_weight,
            nested_priors,
        )

    def revised(
        self, added_df: DataFrame, removed_df: DataFrame, label: str
    ) -> TargetStatistics:
        """Return statistics updated to include ``added_df`` and exclude ``removed_df``.

        Removed rows must be part of the fitted data. Only the affected days and the per-value
        totals are re-aggregated. A value with no remaining rows is treated as unseen.
        """
        fit = partial(
            self.learn, categories=self.categories, label=label, panel=self.panel
        )
        added_stats, removed_stats = map_concurrently(
            added_df.sparkSession, fit, [added_df, removed_df]
        )
        affected_days = (
            added_stats.by_day.union(removed_stats.by_day)
            .select(_DAY)
            .distinct()
            .collect()
        )
        is_affected = col(_DAY).isin([row[0] for row in affected_days])

        def apply_deltas(
            base_df: DataFrame, increment_df: DataFrame, decrement_df: DataFrame
        ) -> DataFrame:
            decrement_df = decrement_df.withColumns(
                {name: -col(name) for name in (_COUNT, _SUM)}
            )
            combined_df = base_df.unionByName(increment_df).unionByName(decrement_df)
            aggregated_df = combined_df.groupBy(
                *base_df.drop(_COUNT, _SUM).columns
            ).agg(*_build_sum_aggregates())
            return aggregated_df.filter(col(_COUNT) > 0)

        daily, totals = {}, {}
        for name, daily_df in self.daily.items():
            updated_df = apply_deltas(
                daily_df.filter(is_affected),
                added_stats.daily[name],
                removed_stats.daily[name],
            )
            daily[name] = daily_df.filter(~is_affected).unionByName(updated_df)
            totals[name] = apply_deltas(
                self.totals[name], added_stats.totals[name], removed_stats.totals[name]
            )
        by_day = checkpoint(
            apply_deltas(self.by_day, added_stats.by_day, removed_stats.by_day)
        )
        tables = {"daily": daily, "totals": totals, "by_day": by_day}
        return replace(self, last_day=last_day(by_day, _DAY), **tables)

    def sums_up(self, rows: DataFrame, label: str) -> bool:
        """Check that the fitted target count and sum match ``rows`` on each date it contains."""
        daily_df = rows.groupBy(col(self.panel.date).alias(_DAY)).agg(
            F.count(label).alias("n"),
            F.sum(label).alias("total"),
            F.sum(F.abs(label)).alias("size"),
        )
        sum_differs = F.abs(col("total") - col(_SUM)) > 1e-12 * col("size")
        is_mismatch = (col("n") != zeroifnull(_COUNT)) | sum_differs
        return join_by_date(daily_df, self.by_day, _DAY).filter(is_mismatch).isEmpty()

    @property
    def source_columns(self) -> list[str]:
        """The distinct source columns across all categories."""
        return [
            *dict.fromkeys(
                name for columns in self.categories.values() for name in columns
            )
        ]

    @property
    def columns(self) -> list[str]:
        """The names of the encoding columns."""
        return [*map(statistic_column, self.categories)]

    def parent(self, category: str) -> str | None:
        """Return the parent category used as the prior, or None for the global mean.

        The parent has the largest proper subset of this category's columns. Ties break by name.
        """
        if not self.nested_priors:
            return None
        column_sets = {name: set(columns) for name, columns in self.categories.items()}
        candidates = sorted(
            name for name in column_sets if column_sets[name] < column_sets[category]
        )
        return max(candidates, key=lambda name: len(column_sets[name]), default=None)

    def code(self, category: str) -> Column:
        """Build a category's target encoding expression. Requires ``with_past`` output."""
        parent = self.parent(category)
        weight = self.prior_weight
        prior = col(PRIOR) if parent is None else self.code(parent)
        count, total = map(zeroifnull, _get_past_column_names(category).values())
        return (total + weight * prior) / (count + weight)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``prior`` and each category's encoding to training or inference rows.

        Rows without a date are treated as later than the training period. If all rows are later,
        as in a forecast, only the per-value totals are read. Key columns are scanned repeatedly.
        """
        encodings = {
            statistic_column(name): self.code(name) for name in self.categories
        }
        passthrough_cols = rows.drop(PRIOR, *encodings).columns
        return (
            self.with_past(rows)
            .withColumns(encodings)
            .select(*passthrough_cols, PRIOR, *encodings)
        )

    def latest_codes(self) -> DataFrame:
        """Return ``n_rows`` and the post-training encoding (``code``) per category and value."""
        prior = (
            self.by_day.agg(try_divide(F.sum(_SUM), F.sum(_COUNT))).first()[0] or 0.0
        )

        def compute_encodings(name: str) -> DataFrame:
            columns = self.categories[name]
            totals_df = self.totals[name]
            values_df = totals_df.select(
                f"{_VALUE}.*", _COUNT, _SUM, lit(prior).alias(PRIOR)
            )
            values_df = values_df.withColumnsRenamed(_get_past_column_names(name))
            ancestor = name
            while (ancestor := self.parent(ancestor)) is not None:
                values_df = values_df.withColumn(
                    _VALUE, struct(*self.categories[ancestor])
                )
                values_df = Lookup.of(self.totals[ancestor]).attach(
                    values_df, [_VALUE], columns
                )
                values_df = values_df.withColumnsRenamed(
                    _get_past_column_names(ancestor)
                )
            stat_cols = [
                get_past_row_count(name).alias("n_rows"),
                self.code(name).alias("code"),
            ]
            return values_df.select(lit(name).alias("category"), *columns, *stat_cols)

        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        encodings_df = reduce(union_by_name, map(compute_encodings, self.categories))
        return encodings_df.select("category", *self.source_columns, "n_rows", "code")

    def with_past(self, rows: DataFrame, own_label: str | None = None) -> DataFrame:
        """Add ``prior`` and each category's count and sum over earlier dates, as used by ``code``.

        A series-level category has one aggregate per row. If that is too large to broadcast, the
        aggregates are unioned with the input and shuffled once by value instead of joined. If
        ``rows`` is exactly the fitted data, pass its label column as ``own_label`` to compute
        those aggregates directly from it, so that only the input is shuffled.
        """
        forecast_start = date_add(lit(self.last_day), 1)
        as_of_date = (
            least(self.panel.date, forecast_start)
            if self.panel.date in rows.columns
            else forecast_start
        )
        dated_df = rows.drop(PRIOR, *self.columns).withColumn(_DAY, as_of_date)
        all_after_training = dated_df.filter(col(_DAY) < forecast_start).isEmpty()

        def add_category_key(df: DataFrame, name: str) -> DataFrame:
            return df.withColumn(_VALUE, struct(*self.categories[name]))

        def build_lookup(name: str) -> Lookup | None:
            if all_after_training:
                return Lookup.of(self.totals[name].withColumn(_DAY, forecast_start))
            if _is_within_series(self.categories[name], self.panel):
                if exceeds_broadcast_limit(self.daily[name]):
                    return None
            return Lookup.of(
                _before(self.daily[name], add_category_key(dated_df, name), [_VALUE])
            )

        lookups = map_concurrently(rows.sparkSession, build_lookup, [*self.categories])
        mean = coalesce(try_divide(_SUM, _COUNT), lit(0.0)).alias(PRIOR)
        priors_df = checkpoint(_before(self.by_day, dated_df, []).select(_DAY, mean))
        result_df = join_by_date(dated_df, priors_df, _DAY)
        row_key = [_DAY, *(name for name in self.panel.keys if name in rows.columns)]
        for name, lookup in zip(self.categories, lookups, strict=True):
            if lookup is None and own_label:
                result_df = _add_prior_label_sums(
                    result_df, self.categories[name], own_label, rows.count()
                )
            elif lookup is None:
                result_df = _add_as_of_sums(
                    self.daily[name], add_category_key(result_df, name), [_VALUE]
                )
            else:
                result_df = lookup.attach(
                    add_category_key(result_df, name), [_VALUE, _DAY], row_key
                )
            result_df = result_df.withColumnsRenamed(_get_past_column_names(name))
        return result_df.drop(_VALUE, _DAY)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the aggregate tables and metadata to a new directory."""
        tables = {"by_day": self.by_day}
        for name in self.categories:
            tables |= {
                f"daily/{name}": self.daily[name],
                f"totals/{name}": self.totals[name],
            }
        map_concurrently(
            spark,
            lambda subdir: tables[subdir].write.parquet(f"{path}/{subdir}"),
            [*tables],
        )
        roles = {
            "keys": self.panel.keys,
            "date": self.panel.date,
            "row_id": self.panel.row_id,
        }
        metadata = {
            "categories": self.categories,
            "roles": roles,
            "last_day": self.last_day,
        }
        metadata |= {
            "prior_weight": self.prior_weight,
            "nested_priors": self.nested_priors,
        }
        files.write_json(spark, f"{path}/categories.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetStatistics:
        """Load saved statistics."""
        metadata = files.read_json(spark, f"{path}/categories.json")
        categories = metadata["categories"]
        max_date = dt.date.fromisoformat(metadata["last_day"])
        daily, totals = (
            {name: spark.read.parquet(f"{path}/{subdir}/{name}") for name in categories}
            for subdir in ("daily", "totals")
        )
        panel = Panel(**metadata["roles"])
        by_day = spark.read.parquet(f"{path}/by_day")
        prior_weight = metadata.get("prior_weight", cls.prior_weight)
        nested_priors = metadata.get("nested_priors", cls.nested_priors)
        return cls(
            categories,
            panel,
            max_date,
            daily,
            totals,
            by_day,
            prior_weight,
            nested_priors,
        )


def _get_past_column_names(category: str) -> dict[str, str]:
    return {name: f"{name}_{category}" for name in (_COUNT, _SUM)}


def _build_sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in (_COUNT, _SUM)]


def _is_within_series(columns: Sequence[str], panel: Panel) -> bool:
    """Check whether the columns include all series keys, limiting each value to one row per day."""
    return set(panel.keys) <= set(columns)


def _before(daily_df: DataFrame, query_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and sum over earlier days for each distinct key and day in ``query_df``."""
    return _add_as_of_sums(daily_df, query_df.select(*keys, _DAY).distinct(), keys)


def _add_prior_label_sums(
    rows: DataFrame, keys: Sequence[str], label: str, n_rows: int
) -> DataFrame:
    """Add the cumulative label count and sum per key over strictly earlier days."""
    window = Window.partitionBy(*keys).orderBy(unix_micros(col(_DAY).cast("timestamp")))
    frame = window.rangeBetween(Window.unboundedPreceding, -1)
    label_col = col(label)
    aggs = {_COUNT: F.count(label_col), _SUM: F.sum(label_col.cast("double"))}
    return spread(rows, keys, n_rows).withColumns(
        {name: aggs[name].over(frame) for name in aggs}
    )


def _add_as_of_sums(
    daily_df: DataFrame, query_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each key's cumulative count and sum over strictly earlier days to ``query_df``.

    Query rows sort before same-day aggregate rows, so the running sums exclude the current day.
    """
    is_aggregate = col(_COUNT).isNotNull()
    window = Window.partitionBy(*keys).orderBy(_DAY, is_aggregate)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = [F.sum(name).over(frame).alias(name) for name in (_COUNT, _SUM)]
    combined_df = daily_df.unionByName(query_df, allowMissingColumns=True)
    cumulative_df = combined_df.select(
        *query_df.columns, *running_sums, is_aggregate.alias("_is_figure")
    )
    return cumulative_df.filter(~col("_is_figure")).drop("_is_figure")
