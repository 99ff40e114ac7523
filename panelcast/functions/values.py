"""Helpers for null handling, indicator columns and other simple conversions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, nanvl, struct, when


def known(value: Column | str) -> Column:
    """Return the value, or null if it is NaN."""
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Operators treat only null as missing."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: known(name) for name in float_columns})


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0. Unlike ``fillna``, this also marks the columns as non-nullable."""
    zero = lit(0)
    return df.withColumns({name: coalesce(name, zero) for name in columns})


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, using an epsilon to keep it finite when ``stddev`` is 0 or null."""
    return (value - mean) / (coalesce(stddev, lit(0.0)) + 1e-6)


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that explodes each row into one row per variant, with no join or shuffle.

    Every variant must map the same column names to columns or literals.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))
