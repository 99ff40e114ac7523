"""Text quality classification using a generalised additive model with pairwise interactions.

Each text is converted to a small set of binned features. The model has one lookup table per
feature and per selected feature pair, so a score is a sum of individually interpretable
contributions. The tables are fitted by cyclic boosting of shallow trees, one table at a time.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from panelcast.llm.selection import hash_sample
from panelcast.llm.words import chunks, limit_arrow_batch_size
from panelcast.sources.scratch import checkpoint

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".?",
    "comma_share": b",;:",
    "exclamation_share": b"!",
    "symbol_share": bytes(set(string.punctuation.encode()) - set(b".?,;:!")),
    "line_feed_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    "log_words",
    "mean_word_bytes",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "compressed_share",
    *_BYTE_CLASSES,
)

_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveSpec:
    """Hyperparameters for fitting the model on at most ``max_rows`` labelled rows.

    Main-effect tables have up to ``bins`` entries. Tables for the top ``pairs`` interactions merge
    every ``pair_stride`` bins. Each of the ``cycles`` rounds adds a depth-two tree to every table.
    """

    max_rows: int = 50_000
    bins: int = 64
    pairs: int = 6
    pair_stride: int = 4
    cycles: int = 60
    learning_rate: float = 0.05
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and log-odds ``tables`` by feature indices."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    tables: dict[Term, np.ndarray]
    pair_stride: int

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices by feature and row. A value on an edge falls in the lower bin."""
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def entries(self, bins: np.ndarray, term: Term) -> tuple[np.ndarray, ...]:
        """Return each row's index into the lookup table for ``term``."""
        return tuple(bins[list(term)] // (self.pair_stride if len(term) > 1 else 1))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[self.entries(bins, term)]
        return _sigmoid(logits)

    def score(self, text: Column) -> Column:
        """Return a column with the probability of label 1, computed over the full text."""
        limit_arrow_batch_size()

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_text_features(texts)))

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference.
        return predict_quality.asNondeterministic()(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    spec: AdditiveSpec = AdditiveSpec(),
) -> AdditiveModel:
    """Fit the model on the labelled documents with the smallest id hashes.

    Features are collected to the driver instead of texts. Rows with a null id or label are ignored,
    and duplicate ids count once, with their mean label. With no usable rows, every text scores 0.5.
    """
    limit_arrow_batch_size()

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    labels_df = labels.select(
        "doc_id", col(label).cast("double").alias("label")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_df = labels_df.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_df = hash_sample(checkpoint(matched_df), spec.max_rows)
    df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    df = df.select("doc_id", "label", featurize("text").alias("features"))
    sample = (
        df.groupBy("doc_id", "label").agg(F.min("features").alias("features")).toArrow()
    )
    sample = sample.sort_by("doc_id")
    features = np.frombuffer(b"".join(sample["features"].to_pylist())).reshape(
        -1, len(FEATURES)
    )
    return fit_boosted_tables(features, sample["label"].to_numpy(), spec)


def classify_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The model uses only the text, without truncation, and treats null as empty. Duplicate rows and
    null ids are scored normally, other columns are ignored, and empty input gives empty output.
    """
    scored_df = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each text. All features are 0 for an empty text."""
    masks = np.array(
        [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES.values()]
    )
    masks, compress = masks.astype(float), zstandard.ZstdCompressor(level=1).compress

    def compute_features(content: bytes) -> list[float]:
        words = content.lower().split()
        n_bytes = max(len(content), 1)
        lines = [line for line in content.split(b"\n") if line.strip()]
        counts = Counter(words)
        n_words = max(len(words), 1)
        return [
            log1p(len(words)),
            sum(map(len, words)) / n_words,
            len(counts) / n_words,
            max(counts.values(), default=0) / n_words,
            sum(map(eq, words, words[1:])) / n_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
            min(len(compress(content)), len(content)) / n_bytes,
            *masks
            @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            / n_bytes,
        ]

    batches = (chunk.cast(pa.binary()).to_pylist() for chunk in chunks(texts))
    return np.array(
        [compute_features(text) for batch in batches for text in batch]
    ).reshape(-1, len(FEATURES))


def fit_boosted_tables(
    features: np.ndarray, labels: np.ndarray, spec: AdditiveSpec
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = tuple(_compute_bin_edges(values, spec.bins) for values in features.T)
    model = AdditiveModel(
        edges, float(np.log(base_rate / (1 - base_rate))), {}, spec.pair_stride
    )
    bins = model.bins(features)
    logits = np.full(len(labels), model.intercept)

    def get_table_shape(term: Term) -> tuple[int, ...]:
        return (
            (spec.bins,) if len(term) == 1 else (-(-spec.bins // spec.pair_stride),) * 2
        )

    def get_flat_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(model.entries(bins, term), get_table_shape(term))

    def fit_term_tree(term: Term, indices: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _sigmoid(logits)
        shape = get_table_shape(term)
        weights = (labels - probs, probs * (1 - probs), None)
        histogram = np.stack(
            [np.bincount(indices, weight, np.prod(shape)) for weight in weights]
        )
        return _fit_tree(histogram.reshape(3, *shape), spec.min_leaf_rows)

    def boost_terms(terms: list[Term]) -> None:
        indices = {term: get_flat_indices(term) for term in terms}
        model.tables.update({term: np.zeros(get_table_shape(term)) for term in terms})
        for term in terms * spec.cycles:
            step = spec.learning_rate * fit_term_tree(term, indices[term])[1]
            model.tables[term] += step
            logits[:] += step.ravel()[indices[term]]

    boost_terms([(feature,) for feature in range(len(edges))])
    pairs = combinations(range(len(edges)), 2)
    gains = {pair: fit_term_tree(pair, get_flat_indices(pair))[0] for pair in pairs}
    boost_terms(sorted(gains, key=gains.get, reverse=True)[: spec.pairs])
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges midway between adjacent values: half at quantiles, half in the widest gaps."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantiles = sorted_values[
        np.arange(1, n_bins // 2) * len(sorted_values) // (n_bins // 2)
    ]
    quantile_indices = np.searchsorted(distinct, quantiles).clip(max=len(midpoints) - 1)
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2]
    return midpoints[np.union1d(quantile_indices, gap_indices)]


def _fit_tree(histogram: np.ndarray, min_rows: int) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree and return its gain and per-bin Newton steps.

    ``histogram`` holds gradient sums, Hessian sums and row counts per bin. For a feature pair, the
    tree splits on one axis and then each child on the other, chosen by exhaustive search.
    """
    if histogram.ndim == 2:
        root_split = _find_best_splits(histogram, min_rows)[1]
        children = [
            child for child in np.split(histogram, [root_split], axis=1) if child.size
        ]
        child_splits = [
            (child, *_find_best_splits(child, min_rows)) for child in children
        ]
        steps = np.concatenate(
            [_steps(child, split) for child, _, split in child_splits]
        )
        return sum(gain for _, gain, _ in child_splits), steps
    trees = []
    for transposed in (False, True):
        cumulative = np.cumsum(
            histogram.transpose(0, 2, 1) if transposed else histogram, axis=1
        )
        children = np.stack([cumulative, cumulative[:, -1:] - cumulative], axis=1)
        gains, splits = _find_best_splits(children, min_rows)
        best = gains.sum(axis=0).argmax()
        left, right = (
            _steps(children[:, child, best], splits[child, best]) for child in (0, 1)
        )
        steps = np.where(np.arange(cumulative.shape[1])[:, None] <= best, left, right)
        trees.append((gains[:, best].sum(), steps.T if transposed else steps))
    return max(trees, key=lambda tree: tree[0])


def _find_best_splits(
    histogram: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best last-axis split's gain and left bin count (all bins if not split)."""
    left = np.cumsum(histogram, axis=-1)
    right = left[..., -1:] - left
    gains = left[0] ** 2 / (left[1] + _PENALTY) + right[0] ** 2 / (right[1] + _PENALTY)
    gains[..., :-1][np.minimum(left[2], right[2])[..., :-1] < min_rows] = -np.inf
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _steps(histogram: np.ndarray, split: int) -> np.ndarray:
    left, right = (
        leaf[0].sum() / (leaf[1].sum() + _PENALTY)
        for leaf in np.split(histogram, [split], 1)
    )
    return np.where(np.arange(histogram.shape[1]) < split, left, right)
