"""Fit models on a feature table, score with them, and save them."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.functions.blending import prediction_column
from panelcast.models.binned_boosting import fit_boosted_trees
from panelcast.models.binned_rows import BinnedRows, binned_rows
from panelcast.models.leaf_moves import RegularizationStrength
from panelcast.models.leaf_values import LEAF_INDICES_COL, LeafValueModel
from panelcast.models.presets import BoostingParams
from panelcast.models.tree_nodes import read_trees
from panelcast.operators.checks import DataValidationError
from panelcast.operators.encoding import SHORT_VOCABULARY, Vocabulary, align_columns
from panelcast.operators.target_statistics import TargetStatistics
from panelcast.panel import Panel
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint, ensure_checkpoint_dir, staged

_VECTOR_COL = "_vector"
_PREDICTION_COL = "_prediction"
_HOLDOUT_COL = "_held_back"
_ROWS, _LABEL_TOTAL = "_rows", "_label_total"

# At each tree level, every task sends one histogram per node to the task that splits that node.
# To limit this shuffle, partitions are coalesced to about this many bytes of vectors each.
FIT_TASK_BYTES = "spark.panelcast.fitTaskBytes"
DEFAULT_FIT_TASK_BYTES = 16 * 1024 * 1024

# MLlib does the boosting if its copy of the rows fits in this size: for each fit, 4 bytes per
# feature plus object overhead per row. Larger sets are never cached and train from stored bins.
FIT_CACHE_BYTES = "spark.panelcast.fitCacheBytes"
DEFAULT_FIT_CACHE_BYTES = 256 * 1024 * 1024
_ROW_OBJECT_BYTES = 150

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputLayout:
    """A model's ordered feature columns, string vocabularies and optional target statistics."""

    columns: tuple[str, ...]
    vocabularies: Mapping[str, Vocabulary]
    statistics: TargetStatistics | None = None

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str]) -> InputLayout:
        """Fit a vocabulary for each string column using only the given rows."""
        string_cols = [
            name for name, dtype in rows.dtypes if dtype == "string" and name in columns
        ]
        return cls(
            tuple(columns), {name: Vocabulary.learn(rows, name) for name in string_cols}
        )

    def only(self, columns: Sequence[str]) -> InputLayout:
        """Return the layout restricted to the given features."""
        vocabularies = {
            name: self.vocabularies[name]
            for name in columns
            if name in self.vocabularies
        }
        return InputLayout(tuple(columns), vocabularies, self.statistics)

    def with_statistics(self, statistics: TargetStatistics) -> InputLayout:
        """Return a layout in which target statistics replace the string columns they encode."""
        encoded_cols = {
            name for columns in statistics.categories.values() for name in columns
        }
        remaining_cols = [
            name
            for name in self.columns
            if name not in encoded_cols & set(self.vocabularies)
        ]
        return replace(
            self.only([*remaining_cols, *statistics.columns]), statistics=statistics
        )

    def category_counts(self) -> dict[str, int]:
        """Return the cardinality of each string feature."""
        return {name: vocabulary.size for name, vocabulary in self.vocabularies.items()}

    def lacks_statistics(self, rows: DataFrame) -> bool:
        """Return whether any target statistic columns are missing from the rows."""
        return self.statistics is not None and not set(self.statistics.columns) <= set(
            rows.columns
        )

    def add_statistics(self, rows: DataFrame) -> DataFrame:
        """Add the target statistic columns unless they are already present."""
        return self.statistics.encode(rows) if self.lacks_statistics(rows) else rows

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the target statistics and a code column for each string feature present."""
        rows = self.add_statistics(rows)
        for name, vocabulary in self.vocabularies.items():
            if name in rows.columns:
                rows = vocabulary.encode(rows)
        return rows

    @property
    def numeric_columns(self) -> list[str]:
        """The feature column names, with string columns replaced by their code columns."""
        code_cols = {
            name: vocabulary.code for name, vocabulary in self.vocabularies.items()
        }
        return [code_cols.get(name, name) for name in self.columns]

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the feature vector. Columns match by name and must be numeric; missing ones are 0."""
        numeric_cols = self.numeric_columns
        if missing_cols := [
            name for name in numeric_cols if name not in encoded_df.columns
        ]:
            _log.warning(
                "the rows lack model inputs, which are taken as 0: %s", missing_cols
            )
        vector = array_to_vector(array(*numeric_cols).cast("array<double>"))
        return align_columns(
            encoded_df, numeric_cols, keep=encoded_df.columns
        ).withColumn(_VECTOR_COL, vector)


@dataclass(frozen=True)
class Model:
    """A regressor fitted on ``n_train`` rows, with everything needed to prepare its features.

    ``provenance`` describes the training data and is saved with the model. If the model was fitted
    with leaf penalties, ``leaves`` overrides the trees' original leaf values.
    """

    layout: InputLayout
    pipeline: PipelineModel
    n_train: int
    provenance: Mapping[str, Any] = field(default_factory=dict)
    leaves: LeafValueModel | None = None

    @property
    def trees(self) -> GBTRegressionModel:
        """The trees of a boosted model, with their original leaf values."""
        return self.pipeline.stages[-1]

    @property
    def n_trees(self) -> int:
        """The number of trees in a boosted model."""
        return self.trees.getNumTrees

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Transform the rows with the trees so that ``get_leaf_indices`` can be used on them."""
        return self.trees.transform(self.layout.assemble(self.layout.encode(rows)))

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. The input column order doesn't matter."""
        return self.predict_encoded(self.layout.encode(rows), output_col).select(
            *rows.columns, output_col
        )

    def predict_encoded(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Like ``predict``, for rows already encoded with ``layout.encode``."""
        scored_df = self.pipeline.transform(self.layout.assemble(encoded_df))
        if self.leaves:
            scored_df = scored_df.withColumn(_PREDICTION_COL, self.leaves.prediction())
        return scored_df.select(
            *encoded_df.columns, col(_PREDICTION_COL).alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the trees' gain."""
        importances = self.trees.featureImportances.toArray().tolist()
        return dict(zip(self.layout.columns, importances, strict=True))

    def rmse_by_tree_count(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE on labelled rows after each boosting iteration, in a single pass."""
        vectors = self.layout.assemble(self.layout.encode(rows))
        if self.leaves:
            return self.leaves.rmse_by_tree_count(self.trees, vectors)
        mse_by_iteration = self.trees.evaluateEachIteration(vectors, "squared")
        return [math.sqrt(mse) for mse in mse_by_iteration]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its layout. Any previous model stays loadable until this completes."""
        version = uuid4().hex
        self.pipeline.save(f"{path}/{version}/pipeline")
        for name, vocabulary in self.layout.vocabularies.items():
            vocabulary.table.write.parquet(f"{path}/{version}/codes/{name}")
        extras = {"statistics": self.layout.statistics, "leaves": self.leaves}
        extras = {name: extra for name, extra in extras.items() if extra}
        for name, extra in extras.items():
            extra.save(spark, f"{path}/{version}/{name}")
        metadata = {
            "version": version,
            "extras": [*extras],
            "n_train": self.n_train,
            "columns": self.layout.columns,
            "categories": self.layout.category_counts(),
            "provenance": self.provenance,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a saved model. Raises ``FileNotFoundError`` if there is none."""
        metadata = files.read_json(spark, f"{path}/model.json")
        version_dir = f"{path}/{metadata['version']}"
        vocabularies = {
            name: Vocabulary.read(spark, f"{version_dir}/codes/{name}", name, size)
            for name, size in metadata["categories"].items()
        }
        statistics, leaves = (
            (
                extra_cls.load(spark, f"{version_dir}/{name}")
                if name in metadata.get("extras", ())
                else None
            )
            for name, extra_cls in (
                ("statistics", TargetStatistics),
                ("leaves", LeafValueModel),
            )
        )
        layout = InputLayout(tuple(metadata["columns"]), vocabularies, statistics)
        pipeline = PipelineModel.load(f"{version_dir}/pipeline")
        provenance = metadata["provenance"]
        return cls(layout, pipeline, metadata["n_train"], provenance, leaves)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at the path."""
    return files.exists(spark, f"{path}/model.json")


def load_if_readable(spark: SparkSession, path: str) -> Model | None:
    """Load the saved model, or return None if it is missing or corrupt."""
    if not is_saved(spark, path):
        return None
    try:
        return Model.load(spark, path)
    except (
        ValueError,
        LookupError,
        TypeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        _log.warning("treating the model at %s as absent: %s", path, error)
        return None


def predict_members(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a ``pred_<member>`` column per model."""
    for member, model in models.items():
        rows = model.predict(rows, prediction_column(member))
    return rows


class _SharedBins:
    """Binned rows that are materialized on first use and reused by later fits."""

    def __init__(self, stack: ExitStack) -> None:
        self._stack = stack
        self._locks: dict[Hashable, threading.Lock] = {}
        self._stored: dict[Hashable, list[BinnedRows]] = {}

    def get(
        self, key: Hashable, binning: AbstractContextManager[list[BinnedRows]]
    ) -> list[BinnedRows]:
        """Return the binned subsets for this key, entering ``binning`` only on a cache miss."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._stored:
                self._stored[key] = self._stack.enter_context(binning)
            return self._stored[key]


@dataclass(frozen=True, eq=False)
class _TrainingSubsets:
    """Feature vectors, with the filters and row counts of the subsets that share their bins."""

    vectors: DataFrame
    conditions: Sequence[Column]
    counts: Sequence[int]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors that can be reused across fits, along with their source ``rows``.

    A set too large to cache has ``bins``, and its ``vectors`` also hold each feature as a column.
    A set with only some features of a ``wider`` set is trained from that set's bins. For a row
    subset, ``part`` is its index among the ``parts`` that were created together.
    """

    rows: DataFrame
    panel: Panel
    layout: InputLayout
    vectors: DataFrame
    label: str
    n_rows: int
    mean_label: float | None
    bins: _SharedBins | None = None
    wider: TrainingSet | None = None
    parts: _TrainingSubsets | None = None
    part: int = 0

    def subsets(
        self, conditions: Sequence[Column], counted: DataFrame | None = None
    ) -> list[TrainingSet]:
        """Return one subset per filter condition, all backed by the same cache or bins.

        Rows are counted in one pass, or from ``counted``, an ``aggregate_label_stats`` result that
        includes the columns used by the conditions.
        """
        subset_stats = _compute_counts_and_means(
            self.vectors, self.label, conditions, counted
        )
        parts = _TrainingSubsets(
            self.vectors, conditions, [n_rows for n_rows, _ in subset_stats]
        )
        base_set = replace(self, wider=None, parts=parts)

        def build_subset(part: int, n_rows: int, mean: float | None) -> TrainingSet:
            rows = self.rows.filter(conditions[part])
            vectors = self.vectors.filter(conditions[part])
            return replace(
                base_set,
                rows=rows,
                vectors=vectors,
                n_rows=n_rows,
                mean_label=mean,
                part=part,
            )

        return [build_subset(part, *stats) for part, stats in enumerate(subset_stats)]

    def only(self, columns: Sequence[str]) -> TrainingSet:
        """Return the set restricted to the given features, backed by the same cache or bins."""
        layout = self.layout.only(columns)
        indices = [self.layout.columns.index(name) for name in layout.columns]
        slicer = VectorSlicer(
            inputCol="_all_inputs", outputCol=_VECTOR_COL, indices=indices
        )
        sliced_df = slicer.transform(
            self.vectors.withColumnRenamed(_VECTOR_COL, "_all_inputs")
        )
        vectors = sliced_df.drop("_all_inputs")
        wider = self.wider or self
        return replace(
            self, layout=layout, vectors=vectors, wider=wider, parts=None, part=0
        )

    @contextmanager
    def coded_for(self, learner: BoostingParams) -> Iterator[TrainingSet]:
        """Yield the set with any target encoding the learner needs, fitted on this set's rows."""
        categories = learner.coded_categories(self.layout.category_counts())
        if self.layout.statistics or not categories:
            yield self
            return
        priors = (learner.prior_weight, learner.nested_priors)
        statistics = TargetStatistics.learn(
            self.rows, categories, self.label, self.panel, *priors
        )
        layout = self.layout.with_statistics(statistics)
        with training_set(self.rows, layout, self.label, self.panel) as encoded_set:
            yield encoded_set

    def fit(
        self,
        learner: BoostingParams | Estimator,
        loss_callback: Callable[[float], None] | None = None,
    ) -> Model:
        """Fit boosted trees with the given parameters, or any other MLlib regressor.

        ``loss_callback`` is only called when fitting from stored bins; see ``fit_boosted_trees``.
        """
        if not self.n_rows:
            raise DataValidationError("there are no rows to train on")
        if not isinstance(learner, BoostingParams):
            return self._fit_regressor(learner)
        with self.coded_for(learner) as encoded_set:
            if encoded_set.bins:
                model = encoded_set._fit_binned(learner, loss_callback)
            else:
                model = encoded_set._fit_regressor(learner)
            return (
                encoded_set.refit_leaves(model, learner)
                if learner.has_leaf_penalties
                else model
            )

    def fit_with_errors(self, learner: BoostingParams) -> tuple[Model, list[float]]:
        """Like ``fit``, but also return the model's ``rmse_by_tree_count`` on this set's rows.

        A fit from stored bins reports these errors during training, avoiding vector assembly.
        """
        sse_history: list[float] = []
        model = self.fit(
            learner, None if learner.has_leaf_penalties else sse_history.append
        )
        rmse_history = [
            math.sqrt(sse / self.n_rows) for sse in sse_history[: model.n_trees]
        ]
        return model, rmse_history or model.rmse_by_tree_count(self.rows)

    def refit_leaves(self, model: Model, learner: BoostingParams) -> Model:
        """Refit the leaf values of a model trained on this set, using the learner's penalties."""
        leaves = LeafValueModel.fit(model.trees, self.vectors, learner)
        return replace(model, leaves=leaves)

    def refit_each(
        self, model: Model, strengths: Sequence[RegularizationStrength], joint: bool
    ) -> list[Model]:
        """Like ``refit_leaves`` for several regularization strengths, sharing the data passes."""
        fit_fn = LeafValueModel.fit_each_jointly if joint else LeafValueModel.fit_each
        return [
            replace(model, leaves=leaves)
            for leaves in fit_fn(model.trees, self.vectors, strengths)
        ]

    def _fit_binned(
        self, learner: BoostingParams, loss_callback: Callable[[float], None] | None
    ) -> Model:
        _log.info("fitting %s on the bins of %d rows", learner, self.n_rows)
        category_counts = self.layout.category_counts()
        holdout_fraction = learner.validation_fraction
        # The features determine the holdout split, and the categories determine the bin count.
        can_reuse_bins = (
            self.wider
            and not holdout_fraction
            and self.wider.layout.category_counts() == category_counts
        )
        source = self.wider if can_reuse_bins else self
        layout = source.layout
        cardinalities = category_counts if learner.unordered_categories else {}
        categories = {
            layout.columns.index(name): size
            for name, size in cardinalities.items()
            if size > 1
        }
        regressor = learner.regressor(
            max(cardinalities.values(), default=0)
        ).setLeafCol(LEAF_INDICES_COL)
        regressor.setFeaturesCol(_VECTOR_COL).setLabelCol(self.label).setPredictionCol(
            _PREDICTION_COL
        )
        is_holdout = (
            self._is_held_back(holdout_fraction) if holdout_fraction else lit(False)
        )
        bin_params = (regressor.getMaxBins(), learner.seed)
        parts = source.parts or _TrainingSubsets(
            source.vectors, [lit(True)], [source.n_rows]
        )
        data_args = (parts.vectors, layout.numeric_columns, self.label)
        row_counts = None if holdout_fraction else parts.counts
        binning = binned_rows(
            *data_args,
            parts.conditions,
            is_holdout,
            categories,
            *bin_params,
            row_counts,
        )
        cache_key = (
            source.parts or source.vectors,
            holdout_fraction,
            bin_params,
            *categories,
        )
        binned = self.bins.get(cache_key, binning)[source.part]
        feature_indices = [*map(layout.columns.index, self.layout.columns)]
        trees = fit_boosted_trees(
            binned, feature_indices, learner, regressor, loss_callback
        )
        return Model(self.layout, PipelineModel([trees]), self.n_rows)

    def _is_held_back(self, fraction: float) -> Column:
        return pmod(xxhash64(_VECTOR_COL, self.label), lit(1_000_000)) / 1e6 < fraction

    def _fit_regressor(self, learner: BoostingParams | Estimator) -> Model:
        spark = self.vectors.sparkSession
        total_bytes = 8 * self.n_rows * (len(self.layout.columns) + 1)
        task_bytes = int(spark.conf.get(FIT_TASK_BYTES, str(DEFAULT_FIT_TASK_BYTES)))
        vectors = self.vectors.coalesce(math.ceil(total_bytes / task_bytes))
        # Boosting truncates its lineage every ten trees, but only if a checkpoint directory is set.
        ensure_checkpoint_dir(spark)
        _log.info("fitting %s on %d rows", learner, self.n_rows)
        if isinstance(learner, BoostingParams):
            cardinalities = (
                self.layout.category_counts() if learner.unordered_categories else {}
            )
            vectors = vectors.withMetadata(_VECTOR_COL, self._attributes(cardinalities))
            holdout_fraction = learner.validation_fraction
            learner = learner.regressor(
                max(cardinalities.values(), default=0)
            ).setLeafCol(LEAF_INDICES_COL)
            if holdout_fraction:
                vectors = vectors.withColumn(
                    _HOLDOUT_COL, self._is_held_back(holdout_fraction)
                )
                learner.setValidationIndicatorCol(_HOLDOUT_COL)
        regressor = learner.copy()
        regressor.setFeaturesCol(_VECTOR_COL).setLabelCol(self.label).setPredictionCol(
            _PREDICTION_COL
        )
        return Model(
            self.layout, Pipeline(stages=[regressor]).fit(vectors), self.n_rows
        )

    def _attributes(self, cardinalities: Mapping[str, int]) -> dict:
        """Build MLlib vector metadata declaring the categorical features and their cardinality."""
        nominal = [
            {"idx": self.layout.columns.index(name), "num_vals": size}
            for name, size in cardinalities.items()
            if size > 1
        ]
        attributes = {"attrs": {"nominal": nominal}} if nominal else {}
        return {"ml_attr": {"num_attrs": len(self.layout.columns), **attributes}}


def aggregate_label_stats(
    rows: DataFrame, feature_cols: Sequence[str], label: str, *extra_keys: Column
) -> DataFrame:
    """Count complete rows and sum their labels, grouped by the string features and ``extra_keys``.

    The result can be used to fit vocabularies and count subsets, so expensive input is read once.
    """
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in feature_cols
    ]
    label_sum = F.sum(col(label).cast("double")).alias(_LABEL_TOTAL)
    return checkpoint(
        rows.groupBy(*string_cols, *extra_keys).agg(count("*").alias(_ROWS), label_sum)
    )


def _compute_counts_and_means(
    rows: DataFrame, label: str, conditions: Sequence[Column], counted: DataFrame | None
) -> Sequence[tuple[int, float | None]]:
    """Return the row count and mean label for each filter condition."""
    if counted is None:
        counted = rows.withColumns(
            {_ROWS: lit(1), _LABEL_TOTAL: col(label).cast("double")}
        )

    def build_stats_expr(condition: Column) -> Column:
        n_rows, label_sum = (
            F.sum(when(condition, col(name))) for name in (_ROWS, _LABEL_TOTAL)
        )
        return struct(zeroifnull(n_rows), try_divide(label_sum, n_rows))

    return counted.agg(*map(build_stats_expr, conditions)).first() if conditions else []


def prepare_training_set(
    rows: DataFrame, feature_cols: Sequence[str], label: str, panel: Panel = Panel()
) -> AbstractContextManager[TrainingSet]:
    """Build a ``training_set``, fitting its vocabularies and counting its rows in one pass."""
    label_stats_df = aggregate_label_stats(rows, feature_cols, label)
    return training_set(
        rows,
        InputLayout.learn(label_stats_df, feature_cols),
        label,
        panel,
        counted=label_stats_df,
    )


@contextmanager
def training_set(
    rows: DataFrame,
    layout: InputLayout,
    label: str,
    panel: Panel = Panel(),
    keep: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> Iterator[TrainingSet]:
    """Yield complete rows as vectors with the ``keep`` columns, cached until the context exits.

    MLlib scans its input three times before the first tree, so caching pays off even for one fit.
    Partitions on a lost executor are recomputed. Boosting pairs rows with residuals by position,
    so the rows should come from a stored table, which has a deterministic row order.
    The panel's date column is only required for learners that use target statistics.

    Above ``FIT_CACHE_BYTES`` nothing is cached, and fits share compact stored bins instead.
    Pass the rows' ``aggregate_label_stats`` result as ``counted`` to skip a pass over the data.
    """
    ((n_rows, mean_label),) = _compute_counts_and_means(
        rows, label, [lit(True)], counted
    )
    cache_limit = int(
        rows.sparkSession.conf.get(FIT_CACHE_BYTES, str(DEFAULT_FIT_CACHE_BYTES))
    )
    max_cardinality = max(layout.category_counts().values(), default=0)
    has_large_lookups = (
        layout.lacks_statistics(rows) or max_cardinality > SHORT_VOCABULARY
    )
    assembled_df = layout.assemble(layout.encode(rows))
    if n_rows * (4 * len(layout.columns) + _ROW_OBJECT_BYTES) > cache_limit:
        with ExitStack() as stack:
            features_df = assembled_df.select(
                *dict.fromkeys([*layout.numeric_columns, label, *keep])
            )
            if has_large_lookups:
                features_df = stack.enter_context(
                    staged(features_df, {"compression": "zstd"})
                )
            vectors, bins = layout.assemble(features_df), _SharedBins(stack)
            yield TrainingSet(
                rows, panel, layout, vectors, label, n_rows, mean_label, bins
            )
        return
    vectors = assembled_df.select(_VECTOR_COL, label, *keep)
    if has_large_lookups:
        # Large lookup tables may use a shuffle join, whose row order varies between attempts.
        vectors = checkpoint(vectors)
    vectors.persist()
    try:
        vectors.count()
        yield TrainingSet(rows, panel, layout, vectors, label, n_rows, mean_label)
    finally:
        vectors.unpersist()


def fit_model(
    rows: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    learner: BoostingParams | Estimator,
    panel: Panel = Panel(),
) -> Model:
    """Fit one model on complete rows."""
    with prepare_training_set(rows, feature_cols, label, panel) as train_set:
        return train_set.fit(learner)


def refresh_leaves(model: Model, rows: DataFrame, learner: BoostingParams) -> Model:
    """Return a boosted model with its leaf values incrementally updated on new, complete rows.

    Splits, vocabularies and target statistics are unchanged. Only the new rows are read, with one
    aggregation per tree, so this is much cheaper than a full fit. The learner's leaf penalties
    regularize each update.
    """
    current_leaves = model.leaves or LeafValueModel.as_grown(
        read_trees(rows.sparkSession, model.trees)
    )
    with training_set(rows, model.layout, model.trees.getLabelCol()) as new_data:
        updated_leaves = current_leaves.refreshed(
            model.trees, new_data.vectors, learner
        )
    return replace(
        model, leaves=updated_leaves, n_train=model.n_train + new_data.n_rows
    )
