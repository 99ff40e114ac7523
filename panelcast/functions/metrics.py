"""Forecast error metrics.

Each metric is an aggregate expression, so it works on a whole table or with any ``groupBy`` and
uses map-side partial aggregation. Rows with a null actual or forecast are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide


def bias(actual: Column, forecast: Column) -> Column:
    """Return the mean signed error, which is positive if forecasts are too low."""
    return avg(actual - forecast)


def rmse(actual: Column, forecast: Column) -> Column:
    """Return the root mean square error."""
    error = actual - forecast
    return sqrt(avg(error * error))


def mae(actual: Column, forecast: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(actual - forecast))


def smape(actual: Column, forecast: Column) -> Column:
    """Return the symmetric MAPE (0 to 200), excluding rows where both values are 0."""
    return 200 * avg(
        try_divide(F.abs(actual - forecast), F.abs(actual) + F.abs(forecast))
    )


def smape_eps(actual: Column, forecast: Column) -> Column:
    """Return the symmetric MAPE (0 to 200), counting rows where both values are 0 as zero error."""
    return 200 * avg(
        F.abs(actual - forecast) / (F.abs(actual) + F.abs(forecast) + 1e-8)
    )


def n_rows(actual: Column, forecast: Column) -> Column:
    """Count the rows where both the actual and the forecast are non-null."""
    return count(actual - forecast)


METRICS = {
    metric.__name__: metric for metric in (n_rows, bias, rmse, mae, smape, smape_eps)
}


def build_metric_columns(actual: str, forecast: str, *names: str) -> list[Column]:
    """Build the requested metrics for a forecast column, each aliased to its metric name."""
    return [METRICS[name](col(actual), col(forecast)).alias(name) for name in names]


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to six decimals so floating-point summation order does not affect rankings."""
    return F.round(score, 6)
