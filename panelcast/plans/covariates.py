"""Jobs that join oil prices, transactions and holidays to the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.operators import covariates
from panelcast.operators.lookups import join_by_date, join_lookup
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.tables import OIL_PRICE_COLUMN, TRANSACTIONS_COLUMN


def oil_gap_fill(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Impute null oil prices and record the fill method. No rows are added for missing dates."""
    run = Run(spark, data_dir, settings)
    return covariates.interpolate_oil_prices(run.oil, run.panel.date)


def covariate_join(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Join the same-day oil price, store transactions and holiday flag to every history row."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    df = covariates.add_transactions(run.history, run.transactions, panel)
    df = covariates.add_oil_price(df, run.oil, panel.date)
    df = covariates.add_holiday_flags(df, run.holidays, panel.date)
    return df.select(
        panel.row_id,
        panel.date,
        panel.store,
        OIL_PRICE_COLUMN,
        TRANSACTIONS_COLUMN,
        "is_holiday",
    )


def covariates_as_of(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """As-of join the latest oil price and transactions known strictly before each row's date.

    Unlike same-day values, these are also available for future rows.
    """
    run = Run(spark, data_dir, settings)
    row_id = run.panel.row_id
    date_col = run.panel.date
    store_col = run.panel.store
    history_df = run.history.select(
        lit("history").alias("role"), row_id, date_col, store_col
    )
    df = history_df.union(run.future.select(lit("future"), row_id, date_col, store_col))
    prices_df = covariates.build_as_of_lookup(
        df, run.oil, [], date_col, OIL_PRICE_COLUMN, "oil_date"
    )
    transactions_df = covariates.build_as_of_lookup(
        df,
        run.transactions,
        [store_col],
        date_col,
        TRANSACTIONS_COLUMN,
        "transactions_date",
    )
    return join_by_date(
        join_lookup(df, transactions_df, [store_col, date_col]), prices_df, date_col
    ).select(
        "role",
        row_id,
        date_col,
        "oil_date",
        OIL_PRICE_COLUMN,
        "transactions_date",
        TRANSACTIONS_COLUMN,
    )


def holiday_offset_flags(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    more_offsets: Sequence[int] = (2, 7),
) -> DataFrame:
    """Flag rows at the configured day offsets from a holiday, and at ``more_offsets``."""
    run = Run(spark, data_dir, settings)
    panel, spec = run.panel, run.settings.features
    offsets = [*spec.prepost_holiday, *more_offsets]
    flag_offsets = covariates.build_holiday_offsets(offsets, spec.swap_prepost_holiday)
    flagged_df = covariates.add_holiday_flags(
        run.history, run.holidays, panel.date, flag_offsets
    )
    return flagged_df.select(panel.row_id, panel.date, *flag_offsets)
