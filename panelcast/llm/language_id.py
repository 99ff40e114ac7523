"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's affixes, byte n-grams and lexicon entry. Learned transitions
link adjacent words, and forward-backward computes per-word marginals. The model is trained on a
bounded sample and has a bounded size; inference then runs on each partition without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    btrim,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from panelcast.llm.expressions import once
from panelcast.llm.selection import hash_sample
from panelcast.llm.words import (
    CHUNK_BYTES,
    chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sum_runs,
    split_words,
    index_within_groups,
    utf8_bytes,
    extract_words,
)
from panelcast.operators.lookups import get_unused_column_name
from panelcast.sources.scratch import checkpoint

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PUNCTUATION = ".,;:!?()[]\"'"
_GRAM_BYTES, _AFFIX_BYTES = (2, 3, 4), (2, 3, 4)
_SLOT_BITS = 17
# The training sample is loaded in shards of about this size, so long texts need no extra memory.
SHARE_BYTES = 32 << 20
# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSpec:
    """Training configuration for the language tagger.

    Training uses at most ``docs_per_language`` labelled documents per language, untruncated. Each
    step uses ``batch_words`` words of code-switched text, built from single-language runs averaging
    ``mean_run`` words. A small sample is repeated to reach ``steps`` steps per four languages.

    Each language takes 0.6 MB in every task, so exceeding ``max_languages`` raises an error.
    """

    docs_per_language: int = 500
    max_languages: int = 256
    lexicon_size: int = 20_000
    steps: int = 200
    batch_words: int = 1536
    sequence_words: int = 48
    mean_run: int = 24
    learning_rate: float = 0.15
    seed: int = 42


class _Features(NamedTuple):
    """Feature indices for byte n-grams and for whole words, plus the words' byte offsets."""

    by_byte: np.ndarray
    by_word: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF, with ``weights`` indexed by language and feature, and log ``transitions``."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict the language of each text, as a struct of ``lang_pred`` and ``score``.

        The score is that language's expected fraction of the words containing a letter. Ties are
        broken by code point order. Null texts and texts without letters get 'und' with score 0, as
        do all texts if the model has no languages.
        """
        limit_arrow_batch_size()
        labels = pa.array([UNDETERMINED, *self.languages])

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = np.vstack(
                [self._shares(chunk) for chunk in chunks(texts, self._chunk_bytes)]
            )
            scores = np.pad(scores, ((0, 0), (1, 0))).clip(0, 1)
            fields = [labels.take(scores.argmax(axis=1)), pa.array(scores.max(axis=1))]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        # Mark as nondeterministic so the optimizer does not rerun the UDF to filter on its result.
        return predict_language.asNondeterministic()(text)

    def tag_words(self, text: Column) -> Column:
        """Return an array of each word's most likely language, or 'und' if it has no letters."""
        limit_arrow_batch_size()
        labels = pa.array([UNDETERMINED, *self.languages])

        def tag_chunk(chunk: pa.Array) -> pa.Array:
            marginals, lengths = self._marginals(chunk)
            label_ids = np.pad(marginals, ((0, 0), (1, 0))).argmax(axis=1)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), labels.take(label_ids)
            )

        @arrow_udf("array<string>")
        def word_languages(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [tag_chunk(chunk) for chunk in chunks(texts, self._chunk_bytes)]
            )

        return word_languages(text)

    @property
    def _chunk_bytes(self) -> int:
        return CHUNK_BYTES * 4 // max(len(self.languages), 4)

    def _shares(self, texts: pa.Array) -> np.ndarray:
        sums = sum_runs(*self._marginals(texts))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def _marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word marginals (all 0 for words without letters) and per-text word counts."""
        words, lengths = split_words(texts)
        if not self.languages or not len(words):
            return np.zeros((len(words), len(self.languages)), np.float32), lengths
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        potentials = self._potentials(
            _extract_features(encoded.dictionary, self.lexicon)
        )
        marginals, _ = forward_backward(
            potentials, word_ids, lengths, np.exp(self.transitions)
        )
        has_letter = pc.match_substring_regex(encoded.dictionary, _LETTER)
        marginals[~has_letter.to_numpy(zero_copy_only=False)[word_ids]] = 0
        return marginals, lengths

    def _potentials(self, features: _Features) -> np.ndarray:
        scores = np.stack(
            [
                np.add.reduceat(
                    row.take(features.by_byte).sum(axis=0), features.bounds[:-1]
                )
                + row.take(features.by_word).sum(axis=0)
                for row in self.weights
            ]
        )
        return np.exp(scores - scores.max(axis=0)).T.copy()


def fit_language_tagger(
    docs: DataFrame, spec: LanguageSpec = LanguageSpec()
) -> LanguageTagger:
    """Fit the tagger on ``text`` and ``lang``, maximizing conditional likelihood with Adagrad.

    Rows with a null id, a null language or no letters are skipped. Duplicate ids are deduplicated
    to their minimum text, and other columns are ignored. With no valid rows, it has no languages.
    """
    labelled = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(col("text").rlike(_LETTER))
    )
    doc_keys = checkpoint(labelled.drop("text"))
    languages = (
        doc_keys.select("lang").distinct().orderBy("lang").take(spec.max_languages + 1)
    )
    if len(languages) > spec.max_languages:
        raise ValueError(
            f"lang has more values than max_languages, {spec.max_languages}"
        )
    sample_keys = broadcast(hash_sample(doc_keys, spec.docs_per_language, ["lang"]))
    texts = labelled.join(sample_keys, sample_keys.columns, "left_semi").groupBy(
        *sample_keys.columns
    )
    passages = checkpoint(_split_passages(texts.agg(F.min("text").alias("text")), spec))
    words = passages.select(explode(split(lower("passage"), " ")).alias("word"))
    counts = words.groupBy(btrim("word", lit(_PUNCTUATION)).alias("word")).count()
    lexicon = (
        counts.orderBy(desc("count"), "word").limit(spec.lexicon_size).toArrow()["word"]
    )
    tagger = LanguageTagger(
        languages=tuple(row.lang for row in languages),
        lexicon=lexicon.combine_chunks().cast(pa.string()),
        weights=np.zeros(
            (len(languages), (1 << _SLOT_BITS) + len(lexicon)), np.float32
        ),
        transitions=np.zeros((len(languages),) * 2, np.float32),
    )
    if len(languages) > 1:
        _train(
            tagger,
            _generate_code_switched_batches(passages, tagger.languages, spec),
            spec,
        )
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id`` and the predicted ``lang_pred`` and ``score`` for each input row.

    Predictions use only the text, which is never truncated. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input gives empty output.
    """
    predictions = docs.select("doc_id", tagger.predict(col("text")).alias("language"))
    return predictions.select("doc_id", "language.*")


def filter_by_language(
    docs: DataFrame,
    tagger: LanguageTagger,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any) with at least ``min_score``.

    All columns are preserved. A tagger with no languages cannot classify, so it keeps every row.
    """
    if not tagger.languages:
        return docs
    pred_col = get_unused_column_name(docs, "language")
    language = col(pred_col)["lang_pred"]
    score = col(pred_col)["score"]
    is_match = language.isin(*(languages or tagger.languages)) & (score >= min_score)
    return (
        docs.withColumn(pred_col, tagger.predict(col("text")))
        .filter(is_match)
        .drop(pred_col)
    )


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_pairs: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for concatenated sequences.

    ``word_ids`` maps each word to its row of ``potentials``. Words are packed in time-major order,
    longest sequence first, so that each step advances all active sequences at once.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    position = np.arange(len(word_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    offsets = lengths_to_offsets(np.bincount(position))
    packed_idx = offsets[position] + np.repeat(rank, lengths)
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_idx] = word_ids
    evidence = potentials.take(packed_word_ids, axis=0)
    belief = evidence.copy()
    ones = np.ones_like(transitions)
    step_beliefs = np.split(belief, offsets[1:-1])
    step_evidence = np.split(evidence, offsets[1:-1])

    for previous, current in zip(step_beliefs, step_beliefs[1:]):
        current *= previous[: len(current)].dot(transitions)
        current /= current.dot(ones)
    pair_counts = np.zeros_like(transitions)
    transitions_t = transitions.T.copy()
    for step in range(len(step_beliefs) - 1, 0, -1):
        message = step_evidence[step]
        message /= message.dot(ones)
        backward = message.dot(transitions_t)
        previous = step_beliefs[step - 1][: len(message)]
        if count_pairs:
            pair_counts += (previous / (previous * backward).dot(ones)).T.dot(message)
        previous *= backward
        step_evidence[step - 1][: len(message)] *= backward
    belief /= belief.dot(ones)
    return belief.take(packed_idx, axis=0), pair_counts * transitions


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), _PUNCTUATION)


def _extract_features(words: pa.Array, lexicon: pa.Array) -> _Features:
    """Extract n-gram, lexicon and affix features. Index 0 means absent and always has weight 0."""
    normalized = _normalize_words(words)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(" ", normalized, " ", ""))
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u4", padded, strides=(1,)).copy()
    lengths = np.diff(offsets)

    def hash_ngrams(windows: np.ndarray, n: int, kind: int) -> np.ndarray:
        hashed = (windows << np.uint32(32 - 8 * n)) * _HASH_MULTIPLIER + np.uint32(
            kind * 8 + n
        )
        return ((hashed ^ (hashed >> np.uint32(15))) * _HASH_MULTIPLIER) >> np.uint32(
            32 - _SLOT_BITS
        )

    by_byte = np.stack(
        [hash_ngrams(byte_windows, n, 0) for n in _GRAM_BYTES], dtype=np.intp
    )
    for row, n in zip(by_byte, _GRAM_BYTES):
        for bytes_left in range(1, n):
            row[np.maximum(offsets[1:] - bytes_left, 0)] = 0
    lexicon_idx = pc.index_in(normalized, lexicon).fill_null(-1).to_numpy()
    by_word = [np.where(lexicon_idx < 0, 0, lexicon_idx + (1 << _SLOT_BITS))]
    for n in _AFFIX_BYTES:
        for kind, starts in enumerate(
            (offsets[:-1] + 1, np.maximum(offsets[1:] - 1 - n, 0)), 1
        ):
            by_word.append(
                np.where(lengths - 2 < n, 0, hash_ngrams(byte_windows[starts], n, kind))
            )
    return _Features(by_byte, np.stack(by_word, dtype=np.intp), offsets)


def _split_passages(texts: DataFrame, spec: LanguageSpec) -> DataFrame:
    """Split texts into short passages, each with its ``lang`` and a pseudorandom key ``draw``."""

    def chunk_words(words: Column) -> Column:
        length = lit(spec.sequence_words)
        starts = sequence(lit(1), size(words), length)
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, length))
        )

    passages = posexplode(once(extract_words(col("text")), chunk_words)).alias(
        "place", "passage"
    )
    sort_key = xxhash64("doc_id", "place").alias("draw")
    return texts.select("doc_id", "lang", passages).select("lang", sort_key, "passage")


def _generate_code_switched_batches(
    passages: DataFrame, languages: tuple[str, ...], spec: LanguageSpec
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield synthetic code-switched batches as (words, word id per position, label per position).

    Each run takes the next words of a uniformly sampled language, which balances the classes. A
    shard of the passages is finished only after each of its words has been used.
    """
    rng = np.random.default_rng(spec.seed)
    batch_size = spec.batch_words // spec.sequence_words * spec.sequence_words
    n_shards = ceil(
        passages.agg(F.sum(octet_length("passage"))).first()[0] / SHARE_BYTES
    )
    min_words = batch_size * spec.steps * ceil(len(languages) / 4) / n_shards
    for shard in range(n_shards):
        table = passages.filter(pmod("draw", lit(n_shards)) == shard).toArrow()
        table = table.sort_by([("lang", "ascending"), ("draw", "ascending")])
        words, lengths = split_words(
            table["passage"].combine_chunks().cast(pa.string())
        )
        labels = np.repeat(
            pc.index_in(table["lang"], pa.array(languages)).to_numpy(), lengths
        )
        counts = np.bincount(labels, minlength=len(languages))
        offsets = lengths_to_offsets(counts)
        consumed = np.zeros_like(counts)
        while (consumed < counts).any() or 0 < consumed.sum() < min_words:
            run_ids = np.cumsum(rng.random(batch_size) < 1 / spec.mean_run)
            targets = rng.choice(np.flatnonzero(counts), run_ids[-1] + 1)[run_ids]
            order = np.argsort(targets, kind="stable")
            positions = consumed[targets]
            positions[order] += index_within_groups(targets[order])
            consumed += np.bincount(targets, minlength=len(languages))
            distinct, word_ids = np.unique(
                offsets[targets] + positions % counts[targets], return_inverse=True
            )
            yield words.take(distinct), word_ids, targets


def _train(
    tagger: LanguageTagger,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    spec: LanguageSpec,
) -> None:
    """Update the tagger's weights and transitions in place with Adagrad."""
    lengths = np.full(spec.batch_words // spec.sequence_words, spec.sequence_words)
    successor_idx = np.flatnonzero(np.arange(lengths.sum()) % spec.sequence_words)
    sum_sq = [
        np.full_like(params, 1.0) for params in (tagger.weights, tagger.transitions)
    ]
    for words, word_ids, targets in batches:
        features = _extract_features(words, tagger.lexicon)
        errors, transition_grad = forward_backward(
            tagger._potentials(features),
            word_ids,
            lengths,
            np.exp(tagger.transitions),
            True,
        )
        errors[np.arange(len(targets)), targets] -= 1
        np.subtract.at(
            transition_grad, (targets[successor_idx - 1], targets[successor_idx]), 1
        )

        word_idx = np.arange(len(words))
        byte_to_word = np.repeat(word_idx, np.diff(features.bounds))
        feature_to_word = [byte_to_word] * len(features.by_byte) + [word_idx] * len(
            features.by_word
        )
        feature_ids = np.concatenate(
            [features.by_byte.ravel(), features.by_word.ravel()]
        )
        feature_to_word = np.concatenate(feature_to_word)[feature_ids > 0]
        encoded = pa.array(feature_ids[feature_ids > 0]).dictionary_encode()
        active, inverse = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy().astype(np.intp),
        )
        word_errors = (np.bincount(word_ids, error) for error in errors.T)
        weight_grad = np.stack(
            [np.bincount(inverse, error[feature_to_word]) for error in word_errors]
        )
        sum_sq[0][:, active] += weight_grad**2
        tagger.weights[:, active] -= (
            spec.learning_rate * weight_grad / sum_sq[0][:, active] ** 0.5
        )
        sum_sq[1] += transition_grad**2
        tagger.transitions[:] -= (
            4 * spec.learning_rate * transition_grad / sum_sq[1] ** 0.5
        )
