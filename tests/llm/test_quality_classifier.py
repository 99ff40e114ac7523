"""Tests for the additive quality classifier, including holdout accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.quality_classifier import (
    FEATURES,
    AdditiveSpec,
    fit_boosted_tables,
    classify_quality,
    fit_quality_model,
    extract_text_features,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def made_up_text(number):
    """Generate clean text for even numbers and corrupted text for odd numbers."""
    text = generate_text(number, 30 + number % 50)
    corrupted = [
        text.replace(" ", " | "),
        text.upper(),
        text[:4].strip().join([" "] * 60),
    ]
    return corrupted[number % 3] if number % 2 else text


def test_features_match_hand_computed_values():
    features, null_features = extract_text_features(
        pa.array(["Go go, go go\n\n#1\n#1", None])
    )
    features_by_name = dict(zip(FEATURES, features))
    expected = {
        "mean_word_bytes": 13 / 6,
        "distinct_word_share": 3 / 6,
        "top_word_share": 3 / 6,
        "stutter_share": 2 / 6,
        "repeated_line_share": 1 / 3,
        "upper_share": 1 / 19,
        "symbol_share": 2 / 19,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert not null_features.any()


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_boosted_tables(
            features[:3000], labels[:3000], AdditiveSpec(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (
        (1, 3) in model.tables and accuracy > 0.9 and fit_and_evaluate(pairs=0)[1] < 0.6
    )


def test_model_trained_on_bounded_sample_classifies_holdout(spark):
    docs = with_conflicting_columns(documents(spark, map(made_up_text, range(400))))
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), spec=AdditiveSpec(150)
    )
    holdout = classify_quality(
        docs.filter("doc_id >= 300"), model, threshold=0.7
    ).collect()
    assert {row.doc_id: row.predicted for row in holdout} == {
        n: 1 - n % 2 for n in range(300, 400)
    }

    texts = [*EDGE_CASE_TEXTS, made_up_text(0) + " | x" * 50_000]
    scored_df = classify_quality(documents(spark, texts), model)
    scores = [row.score for row in sorted(scored_df.collect())]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] < 0.5
    )


def test_scores_default_to_half_without_labels(spark):
    docs = spark.createDataFrame([(None, "a", None, None)] * 2, DOCUMENT_SCHEMA)
    model = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert classify_quality(docs, model).collect() == [(None, 0.5, 1)] * 2
    assert classify_quality(docs.limit(0), model).collect() == []


def brute_force_split(indices, values, gradients, hessians):
    """Try every threshold and return the left and right row indices of the best split."""

    def compute_gain(side):
        return gradients[side].sum() ** 2 / (hessians[side].sum() + 1)

    splits = [
        (indices[values[indices] <= threshold], indices[values[indices] > threshold])
        for threshold in np.unique(values)
    ]
    candidates = [split for split in splits[:-1] if min(map(len, split)) >= 3] + splits[
        -1:
    ]
    return max(candidates, key=lambda split: sum(map(compute_gain, split)))


def test_main_effects_match_reference_cyclic_boosting():
    rng = np.random.default_rng(4)
    features = rng.integers(0, 9, (300, 3)).astype(float)
    labels = 1.0 * (
        np.sin(features[:, 0]) + features[:, 1] / 4 + rng.normal(size=300) > 1
    )
    logits = np.full(300, np.log((labels.sum() + 0.5) / (300.5 - labels.sum())))
    for values in [*features.T] * 8:
        probs = 1 / (1 + np.exp(-logits))
        derivatives = (labels - probs, probs * (1 - probs))
        for branch in brute_force_split(np.arange(300), values, *derivatives):
            for leaf in brute_force_split(branch, values, *derivatives):
                logits[leaf] += (
                    0.3 * derivatives[0][leaf].sum() / (derivatives[1][leaf].sum() + 1)
                )
    model = fit_boosted_tables(
        features, labels, AdditiveSpec(pairs=0, cycles=8, learning_rate=0.3)
    )
    np.testing.assert_allclose(model.probabilities(features), 1 / (1 + np.exp(-logits)))


def test_scores_match_reference_table_lookups(spark):
    texts = [*map(made_up_text, range(80))]
    features = extract_text_features(pa.array(texts))
    model = fit_boosted_tables(
        features[:60], np.arange(60) % 3 % 2.0, AdditiveSpec(cycles=5)
    )
    assert sum(len(term) == 2 for term in model.tables) == 6
    for row, values in zip(
        classify_quality(documents(spark, texts), model).collect(), features
    ):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, values)
        ]
        logit = model.intercept + sum(
            table[
                tuple(bins[feature] // (4 if len(term) == 2 else 1) for feature in term)
            ]
            for term, table in model.tables.items()
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))
