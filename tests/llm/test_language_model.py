"""Tests for the recurrent language model: numerical correctness, token counts and holdout gain."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from panelcast.llm.language_model import (
    LanguageModelSpec,
    fit_language_model,
    score_documents,
)
from panelcast.llm.recurrent import (
    END_SYMBOL,
    initialize_weights,
    log_probabilities,
    compute_window_gradients,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SYMBOLS, HIDDEN = 17, 5


def random_weights(dtype):
    rng = np.random.default_rng(0)
    weights = initialize_weights(np.arange(1.0, SYMBOLS + 1), 3, HIDDEN, seed=0)
    return {
        name: (v + rng.normal(0, 0.5, v.shape)).astype(dtype)
        for name, v in weights.items()
    }


def reference_distributions(weights, document):
    """Yield the predicted distribution over all symbols, one time step at a time."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)

    state = np.zeros(len(weights["recurrent"]))
    for symbol in [END_SYMBOL, *document[:-1]]:
        input_proj = (
            np.append(weights["embedding"][symbol], 1) @ weights["input"]
        ).reshape(3, -1)
        hidden_proj = (state @ weights["recurrent"]).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        probs = softmax(np.append(state, 1) @ weights["groups"])
        for name in ("classes", "members"):
            logits = np.append(np.append(state, 1) @ weights[name], 0)
            segments = np.split(
                logits, [*(n * n for n in range(1, len(probs) - 1)), -1]
            )
            probs = np.hstack(
                [
                    p * softmax(segment)
                    for p, segment in zip(probs, segments, strict=True)
                ]
            )
        yield probs


def test_batched_window_scores_match_sequential_reference():
    rng = np.random.default_rng(1)
    weights = random_weights(np.float32)
    docs = [
        [*rng.integers(1, SYMBOLS, size), END_SYMBOL]
        for size in (0, 3, 9000, 0, 700, *range(60))
    ]
    expected = [
        p[s] for doc in docs for p, s in zip(reference_distributions(weights, doc), doc)
    ]
    scores = log_probabilities(weights, np.concatenate(docs).astype(np.uint16))
    np.testing.assert_allclose(scores, np.log(expected), atol=1e-4)
    assert next(reference_distributions(weights, [END_SYMBOL])).sum() == pytest.approx(
        1
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights(np.float64)
    stream = rng.integers(0, SYMBOLS, (9, 4))
    loss_weights = (rng.random((8, 4)) < 0.9) / 32
    window = (stream[:-1], stream[1:], loss_weights, rng.normal(size=(HIDDEN, 4)))
    gradients = {}
    loss, _ = compute_window_gradients(weights, *window, gradients.__setitem__)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_grad = (
                compute_window_gradients(weights, *window, lambda *_: None)[0] - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(numerical_grad, abs=1e-5), (
                name,
                index,
            )


@pytest.mark.parametrize("common_tokens", [20, 250_000])
def test_counts_and_base_scores_are_exact(spark, common_tokens):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 80) for n in range(20)),
        "one",
        "x" * 500,
        generate_text(1, 40_000),
    ]
    texts = [*train_texts, "unseen ONE ka", generate_text(99, 50)]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1

    spec = LanguageModelSpec(coverage=0.3, common_tokens=common_tokens)
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_texts)), spec
    )
    assert len(model.common.tokens) <= common_tokens + 1
    rows = sorted(
        score_documents(
            with_conflicting_columns(documents(spark, texts)), model
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((count + 1) / smoothed_total) for count in token_counts)
        )
        assert -np.inf < row.score < 0


def test_untrained_model_matches_add_one_baseline(spark):
    docs = documents(spark, [generate_text(n, 60) for n in range(10)])
    spec = LanguageModelSpec(coverage=0.2, common_tokens=30, epochs=0)
    model = fit_language_model(docs.filter("doc_id < 8"), spec)
    for row in score_documents(docs, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_distributed_training_learns_word_order(spark):
    cycle = [f"w{n % 12}" for n in range(600)]
    docs = documents(spark, [" ".join(cycle[n % 12 :]) for n in range(48)]).repartition(
        3
    )
    spec = LanguageModelSpec(lanes=4, learning_rate=0.02, epochs=2)
    holdout_texts = [
        " ".join(cycle[:120]),
        " ".join(random.Random(0).sample(cycle[:120], 120)),
    ]
    scores = score_documents(
        documents(spark, holdout_texts), fit_language_model(docs, spec)
    )
    in_order, shuffled = sorted(scores.collect())
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert (
        in_order.score > in_order.base_score / 5
        and shuffled.score < shuffled.base_score
    )


def test_trained_scores_match_reference_forward_pass(spark):
    train_texts = [generate_text(n, 200) for n in range(30)]
    holdout_texts = [f"{generate_text(99, 300)} NEW ka", ""]
    model = fit_language_model(
        documents(spark, train_texts), LanguageModelSpec(coverage=0.6, lanes=4)
    )
    counts = Counter(word for text in train_texts for word in text.split())
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    oov_symbol = model.weights["members"].shape[1]
    vocab = dict(zip(ranked, range(1, oov_symbol)))
    oov_total = sum(counts[word] + 1 for word in ranked[oov_symbol - 1 :]) + 1
    assert 0.6 <= (30 + sum(map(counts.get, vocab))) / (30 + counts.total()) < 0.7
    rows = sorted(score_documents(documents(spark, holdout_texts), model).collect())
    for text, row in zip(holdout_texts, rows, strict=True):
        words = text.lower().split()
        document = [*(vocab.get(word, oov_symbol) for word in words), END_SYMBOL]
        probs = [
            p[s]
            for p, s in zip(reference_distributions(model.weights, document), document)
        ]
        probs += [(counts[word] + 1) / oov_total for word in words if word not in vocab]
        assert (
            row.score
            == pytest.approx(np.log10(probs).sum(), rel=1e-5)
            != row.base_score
        )


def test_vocabulary_exceeding_uint16_is_sensitive_to_rare_word_order(spark):
    words = [f"w{n:05}" for n in range(70_000)]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    model = fit_language_model(documents(spark, texts), LanguageModelSpec(coverage=1.0))
    rare_word_texts = [" ".join(words[-100:]), " ".join(reversed(words[-100:]))]
    forward_row, reversed_row = score_documents(
        documents(spark, rare_word_texts), model
    ).collect()
    assert (
        model.common.other > 70_000
        and abs(forward_row.score - reversed_row.score) > 1e-3
    )


def test_holdout_gain_is_independent_of_partitioning(spark):
    texts = [generate_text(n, 250, lang) for lang in ("aa", "bb") for n in range(211)]
    holdout_df = documents(
        spark, [generate_text(999, 3000, lang) for lang in ("aa", "bb")]
    ).coalesce(1)

    def compute_gain(num_partitions):
        docs = documents(spark, texts).repartitionByRange(num_partitions, "doc_id")
        model = fit_language_model(
            docs, LanguageModelSpec(first_tokens=10_000, lanes=4)
        )
        scores = score_documents(holdout_df, model)
        return scores.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]

    # Identifying which of the two languages a text uses gains log10(2) per in-vocabulary word.
    assert [compute_gain(1), compute_gain(16), compute_gain(211)] == pytest.approx(
        [0.8 * log10(2)] * 3, abs=0.03
    )


def test_handles_empty_input_null_ids_and_duplicate_rows(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    docs = spark.createDataFrame([(None, "a b", None, None)] * 2, DOCUMENT_SCHEMA)
    assert [row[:5] for row in score_documents(docs, model).collect()] == [
        (None, 3, 0, 0, 0)
    ] * 2
