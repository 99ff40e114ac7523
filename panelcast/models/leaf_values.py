"""L1 and L2 regularization for the leaf values of boosted trees.

MLlib trains trees without these penalties, so the leaf values w are refitted afterwards to minimize
half the sum of squared errors plus alpha * |w| + lambda * w * w / 2 per leaf. This is done either
tree by tree, in closed form and scaled by the learning rate, or for all leaves jointly, with
MLlib's elastic net on sparse leaf indicators. Either way, only aggregates leave the executors.

Warm-starting the same updates from a model's values adapts it to new data without adding trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat_ws,
    count,
    explode,
    size,
    sqrt,
    stddev_pop,
    transform,
    when,
)

from panelcast.models.leaf_moves import (
    RegularizationStrength,
    by_position,
    compute_leaf_updates,
    path_sums,
)
from panelcast.models.presets import BoostingParams
from panelcast.models.tree_nodes import Tree
from panelcast.sources import files
from panelcast.sources.scratch import staged
from panelcast.threads import map_concurrently

LEAF_INDICES_COL = "_leaf_numbers"

# Residuals are recomputed and staged after this many trees.
TREES_PER_CHECKPOINT = 128

# Up to this many leaves, one pass builds the normal equations. Above it, each iteration is a pass.
NORMAL_EQUATION_LEAVES = 1024
_MAX_ITER_BY_SOLVER = {"normal": 50_000, "l-bfgs": 300}

# Each tree's indicators sum to 1, so the unregularized solution is not unique.
# This tiny per-row L2 penalty selects the minimum-norm solution.
_REG_EPSILON = 1e-10


@dataclass(frozen=True)
class LeafValueModel:
    """Predicts ``base``, the mean training label, plus the value of a row's leaf in each tree."""

    base: float
    by_tree: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, trees: GBTRegressionModel, vectors: DataFrame, params: BoostingParams
    ) -> LeafValueModel:
        """Fit with the penalties in ``params``. The trees must output ``LEAF_INDICES_COL``."""
        if not params.joint_leaves:
            return cls.fit_each(trees, vectors, [params.leaf_penalties])[0]
        return cls.fit_each_jointly(trees, vectors, [params.leaf_penalties])[0]

    @classmethod
    def fit_each_jointly(
        cls,
        trees: GBTRegressionModel,
        vectors: DataFrame,
        strengths: Sequence[RegularizationStrength],
    ) -> list[LeafValueModel]:
        """Fit all leaves jointly for each strength, assigning rows to leaves only once."""
        baseline = cls._mean_only(trees, vectors)
        with staged(
            _compress_by_leaves(_assign_leaves(trees, vectors))
        ) as compressed_df:
            fit = partial(baseline._fit_jointly, compressed_df)
            return map_concurrently(vectors.sparkSession, fit, strengths)

    @classmethod
    def fit_each(
        cls,
        trees: GBTRegressionModel,
        vectors: DataFrame,
        strengths: Sequence[RegularizationStrength],
    ) -> list[LeafValueModel]:
        """Fit tree by tree for each strength, sharing the same passes over the data."""
        return cls._mean_only(trees, vectors)._moved(trees, vectors, strengths)

    @classmethod
    def as_grown(cls, trees: Sequence[Tree]) -> LeafValueModel:
        """Build a model from the original leaf values. The first tree includes the base."""
        return cls(0.0, [tree.value[tree.leaves] for tree in trees])

    def refreshed(
        self, trees: GBTRegressionModel, vectors: DataFrame, params: BoostingParams
    ) -> LeafValueModel:
        """Return a copy updated on new data, tree by tree, with each update regularized.

        Leaves that receive no rows keep their values.
        """
        return self._moved(trees, vectors, [params.leaf_penalties])[0]

    @property
    def values(self) -> np.ndarray:
        """All leaf values, concatenated in tree order."""
        return np.concatenate(self.by_tree)

    def prediction(self) -> Column:
        """Return the prediction column for rows already transformed by the trees."""
        base = self.base
        values = self.values
        offsets = self._firsts

        @arrow_udf("double")
        def leaf_sum(leaf_indices: pa.Array) -> pa.Array:
            leaves = leaf_indices.flatten().to_numpy().reshape(-1, len(offsets))
            return pa.array(base + values[leaves + offsets].sum(axis=1))

        return leaf_sum(get_leaf_indices())

    def rmse_by_tree_count(
        self, trees: GBTRegressionModel, vectors: DataFrame
    ) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass."""
        base = self.base
        values = self.values
        offsets = self._firsts

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = batch["leaves"].flatten().to_numpy().reshape(-1, len(offsets))
                errors = (
                    values[leaves + offsets].cumsum(axis=1).T
                    + base
                    - batch["label"].to_numpy()
                )
                sums = [
                    range(len(offsets)),
                    [len(batch)] * len(offsets),
                    (errors**2).sum(axis=1),
                ]
                yield pa.record_batch(sums, ["tree", "n", "squares"])

        leaves_df = (
            _assign_leaves(trees, vectors)
            .select(get_leaf_indices().alias("leaves"), "label")
            .dropna()
        )
        by_tree = leaves_df.mapInArrow(
            sum_squared_errors, "tree long, n long, squares double"
        ).groupBy("tree")
        rmse_rows = by_tree.agg(sqrt(F.sum("squares") / F.sum("n"))).collect()
        return [rmse for _, rmse in sorted(rmse_rows)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the leaf values to a new directory."""
        content = {
            "base": self.base,
            "by_tree": [values.tolist() for values in self.by_tree],
        }
        files.write_json(spark, f"{path}/values.json", content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LeafValueModel:
        """Load saved leaf values."""
        content = files.read_json(spark, f"{path}/values.json")
        return cls(content["base"], [*map(np.array, content["by_tree"])])

    @property
    def _firsts(self) -> np.ndarray:
        return np.cumsum([0, *map(len, self.by_tree[:-1])])

    @classmethod
    def _mean_only(
        cls, trees: GBTRegressionModel, vectors: DataFrame
    ) -> LeafValueModel:
        zeros = [np.zeros((tree.numNodes + 1) // 2) for tree in trees.trees]
        return cls(vectors.agg(avg(trees.getLabelCol())).first()[0], zeros)

    def _moved(
        self,
        trees: GBTRegressionModel,
        vectors: DataFrame,
        strengths: Sequence[RegularizationStrength],
    ) -> list[LeafValueModel]:
        leaves_df = _assign_leaves(trees, vectors)
        learning_rates = _get_learning_rates(trees)
        by_tree = [np.tile(values[:, None], len(strengths)) for values in self.by_tree]

        def build_models() -> list[LeafValueModel]:
            return [
                LeafValueModel(self.base, values)
                for values in zip(*(t.T.copy() for t in by_tree))
            ]

        for start in range(0, len(by_tree), TREES_PER_CHECKPOINT):
            chunk = slice(start, start + TREES_PER_CHECKPOINT)
            # Before the first update, the residuals are the same for all strengths.
            models = build_models() if start else [self]
            residuals_df = leaves_df.withColumn(
                "predictions", predictions(models)
            ).select(
                transform("predictions", lambda p: col("label") - p).alias("residuals"),
                F.slice(get_leaf_indices(), start + 1, TREES_PER_CHECKPOINT).alias(
                    "leaves"
                ),
            )
            with staged(residuals_df) as staged_df:
                updates = compute_leaf_updates(
                    staged_df,
                    [*map(len, by_tree[chunk])],
                    learning_rates[chunk],
                    strengths,
                )
            by_tree[chunk] = map(np.add, by_tree[chunk], updates)
        return build_models()

    def _fit_jointly(
        self, compressed_df: DataFrame, strength: RegularizationStrength
    ) -> LeafValueModel:
        (reg_alpha, reg_lambda), weight = strength, col("weight")
        by_tree = [*map(np.zeros_like, self.by_tree)]
        residual = col("label") - self.base
        has_variance = F.max("label") > F.min("label")
        totals = [F.sum(weight * term) for term in (1, weight, residual * residual)]
        has_variance, n_rows, sum_sq_weights, sse = compressed_df.agg(
            has_variance, *totals
        ).first()
        if not has_variance:
            return LeafValueModel(self.base, by_tree)
        # MLlib divides its L2 penalty by the label's standard deviation, which each solver computes
        # differently. Scale the label to unit variance so the penalty is applied as specified.
        solver = "normal" if len(self.values) <= NORMAL_EQUATION_LEAVES else "l-bfgs"
        stddev = (
            sse / (n_rows if solver == "normal" else n_rows - sum_sq_weights / n_rows)
        ) ** 0.5
        tokens = transform("leaves", lambda leaf, tree: concat_ws(":", tree, leaf))
        train_df = compressed_df.select(
            tokens.alias("leaves"), (residual / stddev).alias("label"), weight
        )
        vectorizer = CountVectorizer(inputCol="leaves", outputCol="features")
        vectorizer = vectorizer.setVocabSize(len(self.values)).fit(train_df)
        l1 = reg_alpha / n_rows / stddev
        l2 = reg_lambda / n_rows if reg_alpha or reg_lambda else _REG_EPSILON
        regression = LinearRegression(
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2),
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            solver=solver,
            maxIter=_MAX_ITER_BY_SOLVER[solver],
            tol=1e-12,
        )
        coefficients = regression.fit(
            vectorizer.transform(train_df)
        ).coefficients.toArray()
        for token, coefficient in zip(vectorizer.vocabulary, coefficients, strict=True):
            tree, leaf = map(int, token.split(":"))
            by_tree[tree][leaf] = coefficient * stddev
        return LeafValueModel(self.base, by_tree)


def predictions(models: Sequence[LeafValueModel]) -> Column:
    """Return an array of each model's prediction, for rows transformed by their shared trees."""
    bases = np.array([model.base for model in models])
    by_tree = [
        np.column_stack(values) for values in zip(*(model.by_tree for model in models))
    ]

    @arrow_udf("array<double>")
    def leaf_sums(leaf_indices: pa.Array) -> pa.Array:
        sums = bases + path_sums(by_tree, by_position(leaf_indices))
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * len(bases), sums.ravel()
        )

    return leaf_sums(get_leaf_indices())


def get_leaf_indices() -> Column:
    """Return the leaf index in each tree, for rows already transformed by the trees."""
    return vector_to_array(col(LEAF_INDICES_COL)).cast("array<int>")


def _assign_leaves(trees: GBTRegressionModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).select(
        LEAF_INDICES_COL, col(trees.getLabelCol()).alias("label")
    )


def _compress_by_leaves(leaves_df: DataFrame) -> DataFrame:
    """Reduce each group of rows with the same ``leaves`` to at most two weighted rows.

    Their labels are the group mean plus and minus one standard deviation, preserving squared error.
    """
    stats_df = leaves_df.groupBy(get_leaf_indices().alias("leaves")).agg(
        count("*").alias("n"),
        avg("label").alias("mean"),
        stddev_pop("label").alias("spread"),
    )
    stddev = col("spread")
    offsets = when(stddev > 0, array(-stddev, stddev)).otherwise(array(stddev))
    exploded_df = stats_df.select(
        "*", (col("n") / size(offsets)).alias("weight"), explode(offsets)
    )
    return exploded_df.select(
        "leaves", (col("mean") + col("col")).alias("label"), "weight"
    )


def _get_learning_rates(trees: GBTRegressionModel) -> list[float]:
    # MLlib fits trees after the first to the unhalved squared-error gradient: twice the residuals.
    first, *rest = trees.treeWeights
    return [first, *(2 * rate for rate in rest)]
