"""Feature diagnostics: permutation importance and correlation-based redundancy checks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.metrics import build_metric_columns
from panelcast.models.fitting import Model
from panelcast.operators.checks import require_non_empty
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import create_single_partition_df

# Values are permuted within random buckets of about this many rows.
_SHUFFLE_BUCKET_ROWS = 1000

# Features with at least this absolute correlation are identical up to scale and rounding.
_REDUNDANCY_THRESHOLD = 1 - 1e-9

# A feature with at most this variance is constant up to rounding.
_MIN_VARIANCE = 1e-12


def compute_permutation_importance(
    model: Model, df: DataFrame, label: str, row_id: str
) -> DataFrame:
    """Compute the model's ``rmse`` with each feature permuted in turn.

    ``rmse_increase`` over the unpermuted baseline is the permutation importance of Breiman (2001).
    Rows are bucketed by a hash of their id, and each takes its value from the next in its bucket.
    One evenly distributed shuffle therefore serves all features, and the result is deterministic.
    Features that no tree splits on can't affect predictions, so they reuse the baseline score.
    """
    df = model.layout.add_statistics(df)
    used_cols = _get_used_inputs(model)
    row_hash = xxhash64(row_id)
    unused_cols = [name for name in model.layout.columns if name not in used_cols]
    n_buckets = max(1, math.ceil(df.count() / _SHUFFLE_BUCKET_ROWS))
    window = Window.partitionBy(pmod(row_hash, lit(n_buckets))).orderBy(
        row_hash, row_id
    )
    values = struct(*used_cols)
    feature = col("feature")
    permuted_cols = {
        name: when(feature == name, col("_lender")[name]).otherwise(col(name))
        for name in used_cols
    }
    variants_df = (
        df.withColumn(
            "_lender", coalesce(lead(values).over(window), first(values).over(window))
        )
        # A null feature marks the unpermuted baseline.
        .withColumn("feature", explode(lit([None, *used_cols]))).withColumns(
            permuted_cols
        )
    )
    predictions_df = model.predict(variants_df, "p")
    metrics_df = predictions_df.groupBy("feature").agg(
        *build_metric_columns(label, "p", "n_rows", "rmse")
    )
    features_sharing_score = when(
        feature.isNull(), lit([None, *unused_cols])
    ).otherwise(array(feature))
    metrics_df = metrics_df.withColumn("feature", explode(features_sharing_score))
    baseline_rmse = F.max(when(feature.isNull(), col("rmse"))).over(
        Window.partitionBy()
    )
    return metrics_df.withColumn("rmse_increase", col("rmse") - baseline_rmse).dropna(
        subset="feature"
    )


def _get_used_inputs(model: Model) -> Sequence[str]:
    """Return the features a boosted model splits on, or all features if there are no such splits."""
    importances = (
        model.importances() if isinstance(model.trees, GBTRegressionModel) else {}
    )
    return [
        name for name, importance in importances.items() if importance
    ] or model.layout.columns


def find_most_correlated_inputs(
    df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """For each numeric feature, find the earlier feature with the highest absolute correlation.

    ``is_redundant`` flags a feature that is only a rescaling of that one. The first feature and
    constant features have no ``closest``. The DataFrame is scanned once and must not be empty.
    Tasks emit only aggregated cross products.
    """
    corr_matrix = _compute_correlation_matrix(df, feature_cols)
    records = []
    for index, name in enumerate(feature_cols):
        record = {"feature": name, "is_redundant": False}
        abs_correlations = np.abs(corr_matrix[index, :index]).round(10)
        if np.isfinite(abs_correlations).any():
            closest = int(np.nanargmax(abs_correlations))
            record |= {
                "closest": feature_cols[closest],
                "correlation": float(corr_matrix[index, closest]),
                "is_redundant": bool(
                    abs_correlations[closest] >= _REDUNDANCY_THRESHOLD
                ),
            }
        records.append(record)
    schema = "feature string, closest string, correlation double, is_redundant boolean"
    return create_single_partition_df(df.sparkSession, records, schema)


def _compute_correlation_matrix(
    df: DataFrame, feature_cols: Sequence[str]
) -> np.ndarray:
    """Compute the Pearson correlation matrix, with NaN for constant features.

    Cross products are centred before merging for numerical stability.
    """
    n_features = len(feature_cols)
    schema = "n long, means array<double>, products array<double>"

    def build_summary(
        n: int, means: np.ndarray, products: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"n": [n], "means": [means], "products": [products.ravel()]}
        )

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        means = values.mean(axis=1)
        values -= means[:, None]
        return build_summary(len(batch), means, values @ values.T)

    def merge_summaries(
        summaries: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        means = np.zeros(n_features)
        products = np.zeros(n_features * n_features)
        for summary in (
            summary for batch in summaries for summary in batch.to_pylist()
        ):
            delta = summary["means"] - means
            weight = summary["n"] / (n + summary["n"])
            products += (
                summary["products"] + n * weight * np.outer(delta, delta).ravel()
            )
            n = n + summary["n"]
            means = means + weight * delta
        if n:
            yield build_summary(n, means, products)

    numeric_df = df.select(*(col(name).cast("double") for name in feature_cols))
    partials_df = numeric_df.mapInArrow(
        lambda batches: merge_summaries(map(summarize_batch, filter(len, batches))),
        schema,
    )
    total_df = checkpoint(
        partials_df.repartition(1).mapInArrow(merge_summaries, schema)
    )
    require_non_empty(total_df, "the feature table")
    n, _, products = total_df.first()
    covariances = np.reshape(products, (n_features, n_features)) / max(n - 1, 1)
    variances = covariances.diagonal()
    stddevs = np.sqrt(np.where(variances > _MIN_VARIANCE, variances, np.nan))
    return covariances / np.outer(stddevs, stddevs)
