"""Feature table construction: builds every feature group in one query plan from a ``FeatureSpec``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp
from pyspark.sql.types import NumericType

from panelcast.functions.calendar import calendar_fields, is_friday_month_end
from panelcast.functions.values import (
    replace_nan_with_null,
    fill_nulls_with_zero,
    zscore,
)
from panelcast.operators import covariates
from panelcast.operators.covariates import CovariateTables
from panelcast.operators.groups import (
    add_trailing_and_join_daily,
    compute_daily_group_features,
    build_group_features,
)
from panelcast.operators.lookups import Lookup, join_lookup
from panelcast.operators.splits import IS_FUTURE, get_date_range
from panelcast.operators.stored_series import stored_trailing
from panelcast.operators.windows import (
    Trailing,
    add_trailing_features,
    build_day_lags,
    build_day_range_window,
    lags,
    build_rolling_features,
)
from panelcast.panel import Panel
from panelcast.settings import FeatureSpec
from panelcast.sources.tables import OIL_PRICE_COLUMN, TRANSACTIONS_COLUMN

ZSCORE = "sf_zscore"
PROMOTION_INTERACTION = "int_rmean7_onpromo"
FRIDAY_MONTH_END = "is_friday_month_end"

# Candidate columns for the recent sales level, in order of preference.
LEVEL_COLUMNS = ("rmean_7", "rmed_7", "store_family_7_mean")

GroupKeys = tuple[str, ...]


def store_level(panel: Panel) -> Trailing:
    """Define the store's mean over its previous 7 dates, allowing partial windows."""
    return Trailing("store_7_mean", panel.target, "mean", 7, partial=True)


def build_series_level_features(panel: Panel) -> list[Trailing]:
    """Define trailing means and a standard deviation that, unlike the rolling features, tolerate nulls."""
    return [
        Trailing("store_family_7_mean", panel.target, "mean", 7, partial=True),
        Trailing("store_family_28_mean", panel.target, "mean", 28, partial=True),
        Trailing("store_family_7_std", panel.target, "std", 7, partial=True),
    ]


def compute_series_zscore(panel: Panel) -> Column:
    """Compute the z-score of the row's target against the ``build_series_level_features`` statistics."""
    return zscore(
        col(panel.target), col("store_family_7_mean"), col("store_family_7_std")
    )


def get_promotion_count(panel: Panel) -> Column:
    """Return the promotion column as an integer, with nulls replaced by 0."""
    return coalesce(col(panel.promotion).cast("int"), lit(0))


def build_promotion_features(panel: Panel) -> list[Trailing]:
    """Define lagged and rolling promotion count features."""
    column = panel.promotion
    return [
        Trailing(f"{column}_lag1", column, "lag", 1),
        Trailing(f"{column}_lag7", column, "lag", 7),
        Trailing(f"{column}_rsum7", column, "sum", 7, partial=True),
        Trailing(f"{column}_rmean28", column, "mean", 28, partial=True),
    ]


def build_interactions(columns: Collection[str], panel: Panel) -> dict[str, Column]:
    """Build the interaction features whose inputs are present in ``columns``."""
    interactions = {}
    level_col = next((name for name in LEVEL_COLUMNS if name in columns), None)
    if level_col and panel.promotion in columns:
        interactions[PROMOTION_INTERACTION] = coalesce(
            col(level_col) * col(panel.promotion), lit(0.0)
        )
    if "dow" in columns and "is_month_end" in columns:
        interactions[FRIDAY_MONTH_END] = is_friday_month_end(panel.date)
    return interactions


def build_features(
    df: DataFrame,
    panel: Panel = Panel(),
    spec: FeatureSpec = FeatureSpec(),
    covariate_tables: CovariateTables = CovariateTables(),
    after: dt.date | None = None,
    complete_only: bool = False,
    storage: ExitStack | None = None,
) -> DataFrame:
    """Add every feature in ``spec`` that can be computed from the panel's columns.

    With ``after``, only later rows are returned and most work on earlier rows is skipped. With
    ``complete_only``, rows with any missing value are dropped after window features are computed.

    Rows are shuffled while they are still narrow. The series windows share one shuffle with the
    first group of series whose daily table is too large to broadcast; each further large table adds
    another. Date-only features are added last.

    With ``storage`` and no ``after``, the series are materialized until ``storage`` closes, so the
    result can be read repeatedly without a shuffle. See ``can_store_series`` for supported inputs.
    """
    columns = df.columns
    df = replace_nan_with_null(df)
    calendar = (
        calendar_fields(panel.date, spec.calendar_extras) if spec.add_calendar else {}
    )
    covariate_tables = _select_usable_covariates(covariate_tables, columns, panel, spec)
    target_features = _build_target_features(columns, panel, spec)
    promotion_features = []
    if spec.use_onpromotion and panel.promotion in columns:
        df = df.withColumn(panel.promotion, get_promotion_count(panel))
        promotion_features = build_promotion_features(panel)

    features_by_group: dict[GroupKeys, list[Trailing]] = {}
    for group, feature in target_features:
        features_by_group.setdefault(tuple(sorted(group)), []).append(feature)
    series_features = (
        features_by_group.pop(tuple(sorted(panel.keys)), []) + promotion_features
    )
    lookups = _build_daily_lookups(
        df, panel, features_by_group, covariate_tables.transactions, after
    )
    if after is None and storage is not None:
        df = storage.enter_context(stored_trailing(df, panel, series_features, lookups))
    elif after is None:
        df = _add_trailing_and_daily_features(df, panel, series_features, lookups)
    else:
        df = _join_daily_lookups(
            add_trailing_features(df, panel, series_features, after), panel, lookups
        )

    covariate_names = []
    if covariate_tables.oil is not None:
        df = covariates.add_oil_price(df, covariate_tables.oil, panel.date)
        covariate_names.append(OIL_PRICE_COLUMN)
    if covariate_tables.transactions is not None:
        df = df.fillna(0, TRANSACTIONS_COLUMN)
        covariate_names.append(TRANSACTIONS_COLUMN)
    holiday_offsets = (
        {} if covariate_tables.holidays is None else covariates.HOLIDAY_FLAG_OFFSETS
    )
    prepost_offsets = covariates.build_holiday_offsets(
        spec.prepost_holiday, spec.swap_prepost_holiday
    )
    df = covariates.add_holiday_flags(
        df, covariate_tables.holidays, panel.date, holiday_offsets | prepost_offsets
    )

    output_names = [
        *columns,
        *calendar,
        *covariate_names,
        *holiday_offsets,
        *(f.name for _, f in target_features),
    ]
    zscore_columns = (
        {ZSCORE: compute_series_zscore(panel)}
        if "store_family_7_std" in output_names
        else {}
    )
    output_names += [
        *zscore_columns,
        *(feature.name for feature in promotion_features),
        *prepost_offsets,
    ]
    interactions = (
        build_interactions(output_names, panel) if spec.add_interactions else {}
    )
    # The remaining columns are non-null whenever their inputs are, so drop incomplete rows first.
    filtered_df = drop_incomplete(df) if complete_only else df
    features_df = filtered_df.withColumns(calendar | zscore_columns | interactions)
    if unknown := set(spec.exclude) - set(features_df.columns):
        raise ValueError(
            f"cannot exclude features that aren't built: {', '.join(sorted(unknown))}"
        )
    return features_df.select(*dict.fromkeys([*output_names, *interactions])).drop(
        *spec.exclude
    )


def drop_incomplete(features_df: DataFrame) -> DataFrame:
    """Drop rows with any missing value, leaving those usable for training."""
    return features_df.dropna("any")


def find_duplicate_features(
    columns: Sequence[str], panel: Panel, spec: FeatureSpec
) -> dict[str, str]:
    """Map each duplicate feature to the earlier column that it equals by definition in complete rows."""
    first_by_signature, duplicates = {}, {}
    for group, feature in _build_target_features(columns, panel, spec):
        signature = (frozenset(group), feature.stat, feature.rows, feature.is_pooled)
        if (
            feature.name in columns
            and first_by_signature.setdefault(signature, feature.name) != feature.name
        ):
            duplicates[feature.name] = first_by_signature[signature]
    return duplicates


def fill_incomplete(features_df: DataFrame, panel: Panel) -> DataFrame:
    """Fill missing numeric features with 0 for scoring, leaving the target and row ID unchanged."""
    numeric = [
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return fill_nulls_with_zero(
        features_df, [c for c in numeric if c not in (panel.target, panel.row_id)]
    )


def model_inputs(features_df: DataFrame, panel: Panel) -> list[str]:
    """Return the columns that are safe to use as model inputs.

    The z-score includes the row's own target, and a day's transactions aren't available until it
    ends. Either would leak data, inflating evaluation scores and then failing at forecast time.
    """
    excluded = (panel.row_id, panel.date, panel.target, TRANSACTIONS_COLUMN, ZSCORE)
    return [name for name in features_df.columns if name not in excluded]


def build_horizon_lags(panel: Panel, horizon: int) -> dict[str, Column]:
    """Build target lags of one, two and three horizons, in calendar days."""
    return build_day_lags(panel, (horizon, 2 * horizon, 3 * horizon))


def add_horizon_safe_features(
    future: DataFrame, history: DataFrame, panel: Panel, horizon: int
) -> DataFrame:
    """Add features to future rows using only history at least ``horizon`` calendar days old.

    Unlike short lags, these are available on every day of the horizon. They are the lags from
    ``build_horizon_lags``, plus the count, mean and standard deviation of the non-null values in the
    ``horizon``-day window ending one horizon earlier.
    """
    start_date, end_date = get_date_range(future, panel.date)
    span = dt.timedelta(days=horizon)
    lookback_df = history.filter(
        col(panel.date).between(start_date - 3 * span, end_date - span)
    )
    unlabeled_df = future.drop(panel.target)
    combined_df = unlabeled_df.withColumn(IS_FUTURE, lit(True)).unionByName(
        lookback_df.select(*panel.row_key, panel.target), allowMissingColumns=True
    )
    window = build_day_range_window(panel, 2 * horizon - 1, horizon)
    features = build_horizon_lags(panel, horizon) | {
        "n_known": count(panel.target).over(window),
        "level_mean": avg(panel.target).over(window),
        "level_std": stddev_samp(panel.target).over(window),
    }
    return (
        combined_df.withColumns(features)
        .filter(IS_FUTURE)
        .select(*unlabeled_df.columns, *features)
    )


def _select_usable_covariates(
    covariate_tables: CovariateTables,
    columns: Sequence[str],
    panel: Panel,
    spec: FeatureSpec,
) -> CovariateTables:
    can_join_transactions = (
        panel.store in columns and TRANSACTIONS_COLUMN not in columns
    )
    return CovariateTables(
        oil=covariate_tables.oil if spec.use_oil else None,
        holidays=covariate_tables.holidays if spec.use_holidays else None,
        transactions=(
            covariate_tables.transactions
            if spec.use_transactions and can_join_transactions
            else None
        ),
    )


def _build_target_features(
    columns: Sequence[str], panel: Panel, spec: FeatureSpec
) -> list[tuple[GroupKeys, Trailing]]:
    """Return the target's trailing features in column order, each paired with its grouping keys."""
    requested = [
        (panel.keys, lags(panel.target, spec.lags)),
        (
            panel.keys,
            build_rolling_features(
                panel.target, spec.rolling_windows, spec.rolling_stats
            ),
        ),
        *[
            (group.group_by, build_group_features(panel, group))
            for group in spec.group_aggregates
        ],
    ]
    if spec.add_recent_levels:
        requested.append(((panel.store,), [store_level(panel)]))
        requested.append(
            ((panel.store, panel.family), build_series_level_features(panel))
        )
    return [
        (group, feature)
        for group, features in requested
        if group == panel.keys or set(group) <= set(columns)
        for feature in features
    ]


def _build_daily_lookups(
    df: DataFrame,
    panel: Panel,
    features_by_group: dict[GroupKeys, list[Trailing]],
    transactions: DataFrame | None,
    after: dt.date | None,
) -> dict[GroupKeys, DataFrame]:
    """Build a daily lookup table per group. Transactions go in the store lookup to save a join."""
    lookups = {
        group: compute_daily_group_features(
            df, panel, group, features_by_group[group], after
        )
        for group in features_by_group
    }
    if transactions is not None:
        store_keys = (panel.store,)
        if after is not None:
            transactions = transactions.filter(col(panel.date) > after)
        counts = covariates.get_daily_store_transactions(transactions, panel)
        if store_keys in lookups:
            counts = lookups[store_keys].join(counts, [panel.store, panel.date], "left")
        lookups[store_keys] = counts
    return lookups


def _add_trailing_and_daily_features(
    df: DataFrame,
    panel: Panel,
    features: Sequence[Trailing],
    lookups: dict[GroupKeys, DataFrame],
) -> DataFrame:
    sized_lookups = {group: Lookup.of(daily_df) for group, daily_df in lookups.items()}
    large_groups = [
        group for group, lookup in sized_lookups.items() if group and not lookup.small
    ]
    shuffle_group = next(
        (group for group in large_groups if set(group) <= set(panel.keys)), None
    )
    for group, lookup in sized_lookups.items():
        if group != shuffle_group:
            df = df.join(lookup.marked(), [*group, panel.date], "left")
    if shuffle_group is None:
        return add_trailing_features(df, panel, features)
    return add_trailing_and_join_daily(
        df, panel, features, shuffle_group, sized_lookups[shuffle_group].table
    )


def _join_daily_lookups(
    df: DataFrame, panel: Panel, lookups: dict[GroupKeys, DataFrame]
) -> DataFrame:
    for group, daily_df in lookups.items():
        df = join_lookup(df, daily_df, [*group, panel.date])
    return df
