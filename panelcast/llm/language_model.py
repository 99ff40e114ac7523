"""Document log probabilities under a recurrent language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The network's vocabulary
covers a configured fraction of the corpus. All other tokens map to one out-of-vocabulary (OOV)
symbol and split its probability by their add-one smoothed counts. Counts are exact over all
training documents. The most frequent are sent to every task, and only the long tail is joined by
token, which keeps hot keys out of the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    rand,
    when,
)

from panelcast.llm.recurrent import (
    END_SYMBOL,
    Trainer,
    Weights,
    initialize_weights,
    log_probabilities,
    pad_vocab_size,
)
from panelcast.llm.words import (
    chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack_runs,
    sum_runs,
    split_words,
    count_values,
    utf8_bytes,
)
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint, ensure_checkpoint_dir

# Words are never empty, so the empty string can represent the end token in the counts.
_END_TOKEN = ""
# Longer words are replaced by their digest, so that any token is small enough to send to tasks.
_MAX_TOKEN_LENGTH = 64
_SLICE_SIZE = 8192
# Each lookup rebuilds a hash table of the common tokens; large chunks amortize that cost.
_LOOKUP_BYTES = 10 << 20
# A long text keeps its lane running after the others finish; larger groups reduce such stragglers.
_BATCHES_PER_SCORING_CALL = 4
_SLICE_SCHEMA = "name string, start long, tokens long, means binary"
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


@dataclass(frozen=True)
class LanguageModelSpec:
    """Model size and training configuration.

    The vocabulary consists of the most frequent tokens, enough to make up the fraction ``coverage``
    of all training tokens. ``common_tokens`` caps the number of counts sent to tasks, and therefore
    the vocabulary size.

    In each of the ``epochs``, whole texts are randomly assigned to phases. The first phase trains
    one replica of the network on at most about ``first_tokens``. Each later phase starts from the
    average of the previous replicas and doubles both the replica count and the data per replica.
    Training therefore depends on the size of the corpus, not on its partitioning. With each phase,
    the lane count doubles up to ``max_lanes`` and the learning rate halves down to ``min_rate``.
    """

    coverage: float = 0.8
    common_tokens: int = 250_000
    embedding: int = 15
    hidden: int = 16
    window: int = 16
    epochs: int = 1
    first_tokens: int = 400_000
    lanes: int = 64
    max_lanes: int = 512
    learning_rate: float = 0.02
    min_rate: float = 0.005
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.coverage <= 1:
            raise ValueError(
                f"coverage must be above 0 and at most 1, not {self.coverage}"
            )


@dataclass(frozen=True)
class CommonTokens:
    """The end token followed by the most frequent words, with their counts and corpus totals.

    The first ``other`` tokens form the network's vocabulary; ``other`` itself is the OOV symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    train_tokens: int
    distinct: int
    other: int

    @property
    def mass(self) -> int:
        """The sum of add-one smoothed counts, plus one shared by all unseen tokens."""
        return self.train_tokens + self.distinct + 1

    @property
    def other_mass(self) -> int:
        """The portion of ``mass`` assigned to the OOV symbol."""
        return max(self.mass - int((self.counts[: self.other] + 1).sum()), 1)

    @property
    def symbol_shares(self) -> np.ndarray:
        """The unigram probability of each symbol, as its fraction of ``mass``."""
        smoothed = self.counts[: self.other] + 1
        symbol_mass = np.zeros(self.other + 1)
        symbol_mass[: len(smoothed)], symbol_mass[-1] = smoothed, self.other_mass
        return symbol_mass / symbol_mass.sum()

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every symbol."""
        return np.min_scalar_type(self.other)

    def ranks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return token ranks (``len(tokens)`` if rare), token counts per text, and rare words."""
        words, lengths = _tokenize(texts)
        indices = pc.index_in(words, self.tokens)
        ranks = np.insert(
            indices.fill_null(len(self.tokens)).to_numpy(),
            np.cumsum(lengths),
            END_SYMBOL,
        )
        return ranks, lengths + 1, words.filter(indices.is_null())

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        """Map token ranks to the network's input symbols."""
        in_vocab = ranks < min(self.other, len(self.tokens))
        return np.where(in_vocab, ranks, self.other).astype(self.symbol_type)


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights, the common token counts sent to every task, and the full count table."""

    weights: Weights
    common: CommonTokens
    counts: DataFrame


def fit_language_model(
    docs: DataFrame, spec: LanguageModelSpec = LanguageModelSpec()
) -> LanguageModel:
    """Count and train on every token of every document, on the executors.

    A null or empty text is a single end token, and rows are not deduplicated. Frequency ties in the
    vocabulary are broken by code point order. Empty input gives an untrained model.
    """
    limit_arrow_batch_size()
    spark = docs.sparkSession
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        lambda batches: count_values(_iter_tokens(batches)), "value string, count long"
    )
    counts = partial_counts.groupBy(col("value").alias("token")).agg(
        F.sum("count").alias("count")
    )
    counts = checkpoint(counts)
    common = _collect_common_tokens(counts, spec)
    weights = initialize_weights(
        common.symbol_shares, spec.embedding, spec.hidden, spec.seed
    )

    # Phase p has 4 ** p times as many tokens as the first phase.
    n_phases = ceil(log(3 * common.train_tokens / spec.first_tokens + 1, 4))
    phase_expr = floor(F.log(4.0, 1 + col("draw") * (4**n_phases - 1))).cast("int")
    encoded = texts.mapInArrow(partial(_encode_symbols, common), "symbols binary")
    for epoch in range(spec.epochs):
        with files.temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
            epoch_df = encoded.withColumn("draw", rand(spec.seed + epoch)).withColumn(
                "phase", phase_expr
            )
            epoch_df.write.partitionBy("phase").parquet(f"{temp_dir}/texts")
            epoch_df = spark.read.schema(epoch_df.schema).parquet(f"{temp_dir}/texts")
            for phase in range(n_phases):
                phase_df = epoch_df.filter(col("phase") == phase).repartition(2**phase)
                train = partial(
                    _train_replica, weights, common.symbol_shares, spec, phase
                )
                replicas = phase_df.sortWithinPartitions("draw").mapInArrow(
                    train, _SLICE_SCHEMA
                )
                weights = _average_replicas(replicas, weights)
    return LanguageModel(weights, common, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, token counts and two log10 probabilities of the text for each input row.

    ``n_known`` of a text's ``n_tokens`` occur among the ``train_tokens``. ``base_score`` uses only
    add-one smoothed counts. ``score`` uses the network, carrying its state through the entire text.

    A null or empty text is a single end token. Duplicate rows and null ids are scored normally,
    other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size()
    score_partition = partial(_score_common_tokens, model.weights, model.common)
    partial_scores = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )
    scored = checkpoint(partial_scores.withColumn("row", monotonically_increasing_id()))
    rare_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.counts.hint("merge"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"), F.sum(F.log10(col("count") + 1)).alias("logs")
        )
    )
    rare_log_counts = coalesce("logs", lit(0.0))
    common = model.common
    return scored.join(rare_stats.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
        lit(common.train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts") + rare_log_counts - col("n_tokens") * log10(common.mass)
        ).alias("base_score"),
        (col("score") + rare_log_counts).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened word tokens and the token count of each text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words), _MAX_TOKEN_LENGTH)
    if long_words := words.filter(is_long).cast(pa.binary()).to_pylist():
        # Words never contain spaces, so the leading space keeps digests from colliding with them.
        digests = [f" {hashlib.sha256(word).hexdigest()}" for word in long_words]
        words = pc.replace_with_mask(words, is_long, pa.array(digests))
    return words, lengths


def _iter_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.repeat(_END_TOKEN, len(batch))
        yield from (_tokenize(texts)[0] for texts in chunks(batch["text"]))


def _collect_common_tokens(counts: DataFrame, spec: LanguageModelSpec) -> CommonTokens:
    """Collect the most frequent words, using a count threshold that fits ``spec.common_tokens``.

    The threshold comes from a log-scale histogram, which has at most a few thousand rows.
    """
    count = col("count")
    n_bytes = octet_length("token")
    bucket = when(n_bytes > 0, floor(64 * log2(count))).otherwise(-1)
    histogram = (
        counts.groupBy(bucket).agg(F.min(count), F.count("*"), F.sum(count)).collect()
    )
    distinct, total = (sum(row[col_idx] for row in histogram) for col_idx in (2, 3))
    end_count = sum(row[3] for row in histogram if row[0] < 0)
    threshold = total + 1
    n_words = 0
    for _, min_count, bucket_size, _ in sorted(
        (row for row in histogram if row[0] >= 0), reverse=True
    ):
        if (n_words := n_words + bucket_size) <= spec.common_tokens:
            threshold = min_count
    table = counts.filter((n_bytes > 0) & (count >= threshold)).toArrow()
    table = table.sort_by([("count", "descending"), ("token", "ascending")])
    ranked_counts = np.concatenate([[end_count], table["count"].to_numpy()])
    coverage_idx = int(np.searchsorted(ranked_counts.cumsum(), spec.coverage * total))
    return CommonTokens(
        tokens=pa.concat_arrays(
            [pa.array([_END_TOKEN]), *table["token"].cast(pa.string()).chunks]
        ),
        counts=ranked_counts,
        train_tokens=total,
        distinct=distinct,
        other=pad_vocab_size(coverage_idx + 1),
    )


def _encode_symbols(
    common: CommonTokens, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch["text"], _LOOKUP_BYTES):
            ranks, lengths, _ = common.ranks(texts)
            yield pa.record_batch(
                {"symbols": pack_runs(common.symbols(ranks), lengths)}
            )


def _train_replica(
    weights: Weights,
    shares: np.ndarray,
    spec: LanguageModelSpec,
    phase: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its weight slices with its token count."""
    lanes = min(spec.lanes * 2**phase, spec.max_lanes)
    learning_rate = max(spec.learning_rate / 2**phase, spec.min_rate)
    trainer = Trainer(weights, shares, lanes, spec.window, learning_rate)
    for batch in batches:
        trainer.learn(
            utf8_bytes(batch["symbols"])[0].view(np.min_scalar_type(len(shares) - 1))
        )
    if trainer.tokens:
        yield _build_slice_batch(
            {
                (name, start): (
                    trainer.tokens,
                    values.ravel()[start : start + _SLICE_SIZE],
                )
                for name, values in trainer.weights.items()
                for start in range(0, values.size, _SLICE_SIZE)
            }
        )


def _average_replicas(replicas: DataFrame, previous_weights: Weights) -> Weights:
    """Average the replicas' weights by slice on the executors, collecting only the result."""
    weights = {name: values.copy() for name, values in previous_weights.items()}
    for row in (
        replicas.repartition("name", "start")
        .mapInArrow(_average_slices, _SLICE_SCHEMA)
        .collect()
    ):
        mean = np.frombuffer(row.means, np.float32)
        weights[row.name].reshape(-1)[row.start : row.start + len(mean)] = mean
    return weights


def _average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], tuple[int, np.ndarray]] = {}
    for batch in batches:
        for name, start, n_tokens, means in zip(*batch.to_pydict().values()):
            count, weighted_sum = totals.get((name, start), (0, 0))
            weighted = np.frombuffer(means, np.float32) * np.float64(n_tokens)
            totals[name, start] = (count + n_tokens, weighted_sum + weighted)
    if totals:
        yield _build_slice_batch(
            {key: (count, sums / count) for key, (count, sums) in totals.items()}
        )


def _build_slice_batch(
    slices: dict[tuple[str, int], tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "name": name,
                "start": start,
                "tokens": n_tokens,
                "means": means.astype("f4").tobytes(),
            }
            for (name, start), (n_tokens, means) in slices.items()
        ]
    )


def _score_common_tokens(
    weights: Weights, common: CommonTokens, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores that omit only the count terms of each text's ``rare`` words."""
    counts = np.append(common.counts, 0)
    log_smoothed = np.log10(counts + 1)
    ranks = np.arange(len(counts))
    oov_log_probs = (common.symbols(ranks) == common.other) * (
        log_smoothed - log10(common.other_mass)
    )
    terms = (counts > 0, ranks == ranks[-1], log_smoothed, oov_log_probs)
    while group := [*islice(batches, _BATCHES_PER_SCORING_CALL)]:
        chunk_results = []
        for texts in (
            chunk for batch in group for chunk in chunks(batch["text"], _LOOKUP_BYTES)
        ):
            token_ranks, lengths, rare_words = common.ranks(texts)
            sums = np.stack([sum_runs(term[token_ranks], lengths) for term in terms])
            chunk_results.append(
                (common.symbols(token_ranks), lengths, sums, rare_words)
            )
        symbols, lengths, sums, rare_words = zip(*chunk_results)
        lengths, (n_known, n_rare, log_counts, oov_scores) = np.concatenate(
            lengths
        ), np.hstack(sums)
        network_scores = sum_runs(
            log_probabilities(weights, np.concatenate(symbols)), lengths
        )
        rare_offsets = lengths_to_offsets(n_rare.astype(np.int64))
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays([batch["doc_id"] for batch in group]),
                "n_tokens": lengths,
                "n_known": n_known.astype(np.int64),
                "log_counts": log_counts,
                "score": network_scores / log(10) + oov_scores,
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, pa.concat_arrays(rare_words)
                ),
            }
        )
