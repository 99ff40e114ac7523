"""Tests for the language tagger: forward-backward against brute force, and holdout accuracy."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import language_id
from panelcast.llm.language_id import (
    LanguageSpec,
    filter_by_language,
    fit_language_tagger,
    forward_backward,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang, None)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_cases = [
        (90, None, "aa", None),
        (91, "12 ?", "zz", None),
        (92, "x", None, None),
        rows[0],
    ]
    return spark.createDataFrame(
        [*rows, *edge_cases, (None, "y", "yy", None)], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_language_tagger(with_conflicting_columns(labelled))


def reference_feature_indices(word, lexicon):
    """Return the feature indices for a word's n-grams, prefixes, suffixes and lexicon entry."""

    def hash_feature(ngram, kind):
        hashed = (
            int.from_bytes(ngram.rjust(4, b"\0"), "little") * 0x9E3779B1
            + 8 * kind
            + len(ngram)
        )
        return (hashed % 2**32 ^ hashed % 2**32 >> 15) * 0x9E3779B1 % 2**32 >> 15

    normalized = word.lower().strip(".,;:!?()[]\"'")
    encoded = normalized.encode()
    padded = f" {normalized} ".encode()
    indices = [2**17 + lexicon.index(normalized)] if normalized in lexicon else []
    for size in (2, 3, 4):
        indices += [
            hash_feature(padded[i : i + size], 0) for i in range(len(padded) - size + 1)
        ]
        indices += [
            hash_feature(encoded[:size], 1),
            hash_feature(encoded[-size:], 2),
        ] * (len(encoded) >= size)
    return indices


def test_document_scores_match_brute_force(spark, tagger):
    # Scale down the weights so probabilities don't saturate and every feature affects the score.
    scaled_tagger = replace(tagger, weights=tagger.weights / 10)
    texts = ["Kato, BRÉUG 42 ça x (senho)", "olf", "mi ixt ru wyd"]
    lexicon = tagger.lexicon.tolist()
    for text, row in zip(
        texts, identify_languages(documents(spark, texts), scaled_tagger).collect()
    ):
        words = text.split()
        emissions = np.array(
            [
                scaled_tagger.weights[:, reference_feature_indices(w, lexicon)].sum(1)
                for w in words
            ]
        )
        paths = np.array(list(product(range(2), repeat=len(words))))
        path_scores = emissions[range(len(words)), paths].sum(axis=1)
        path_scores = np.exp(
            path_scores
            + scaled_tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        bb_fraction = np.average(
            paths[:, [word != "42" for word in words]].mean(axis=1), weights=path_scores
        )
        assert row.lang_pred == ("bb" if bb_fraction > 0.5 else "aa")
        assert (
            row.score == pytest.approx(max(bb_fraction, 1 - bb_fraction), abs=1e-5)
            and row.score < 0.99
        )


def test_ties_resolve_to_first_language(spark, tagger):
    zeroed_tagger = replace(
        tagger, weights=tagger.weights * 0, transitions=tagger.transitions * 0
    )
    assert identify_languages(
        documents(spark, ["olf ug"]), zeroed_tagger
    ).collect() == [(0, "aa", 0.5)]


def test_duplicate_rows_do_not_affect_training(spark, labelled, tagger):
    duplicates_df = spark.range(1_000_000).select(
        *map(lit, labelled.filter("lang = 'bb'").first())
    )
    refitted = fit_language_tagger(labelled.union(duplicates_df))
    assert (
        refitted.languages == tagger.languages
        and (refitted.weights == tagger.weights).all()
    )


def test_sharded_training_covers_every_word_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SHARE_BYTES", 20_000)
    rows = [
        (1, " ".join(f"w{n}" for n in range(9000)), "aa", None),
        (2, "語" * 9000, "bb", None),
    ]
    rows += [(n, "12 ?", "bb", None) for n in range(3, 300)]
    spec = LanguageSpec(docs_per_language=1, steps=1)
    fitted = fit_language_tagger(spark.createDataFrame(rows, DOCUMENT_SCHEMA), spec)
    assert len(fitted.lexicon) == 9001 and fitted.weights[:, 2**17 :].any(axis=0).all()
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_tagger(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), LanguageSpec(max_languages=1)
        )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    potentials = rng.random((13, 3))
    transitions = rng.random((3, 3))
    expected_marginals = np.zeros((13, 3))
    expected_pair_counts = np.zeros((3, 3))
    for words in np.split(np.arange(13), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(words))), int)
        weights = potentials[words, paths].prod(axis=1)
        weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, prob in zip(paths, weights / weights.sum()):
            expected_marginals[words, path] += prob
            np.add.at(expected_pair_counts, (path[:-1], path[1:]), prob)
    actual = forward_backward(
        potentials, np.arange(13), lengths, transitions, count_pairs=True
    )
    np.testing.assert_allclose(actual[0], expected_marginals)
    np.testing.assert_allclose(actual[1], expected_pair_counts)


def test_training_skips_invalid_rows_and_prefers_self_transitions(tagger):
    assert tagger.languages == ("aa", "bb")
    assert np.trace(tagger.transitions) > np.trace(tagger.transitions[::-1]) + 1


def test_tags_words_in_code_switched_text(spark, tagger):
    spans = [("aa", 15), ("bb", 4), ("aa", 9), ("bb", 30)]
    text = (
        " ".join(generate_text(100 + size, size, lang) for lang, size in spans) + " 42"
    )
    docs = documents(spark, [text, None])
    rows = docs.select(
        tagger.tag_words(col("text")), tagger.predict(col("text"))
    ).collect()
    assert rows[0][0] == [lang for lang, size in spans for _ in range(size)] + ["und"]
    assert rows[0][1] == ("bb", pytest.approx(34 / 58, abs=0.02))
    assert rows[1] == ([], ("und", 0))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, tagger):
    long_text = f"{generate_text(1, 8000, 'aa')} {generate_text(2, 24_000, 'bb')}"
    texts = [
        generate_text(200, 20, "aa"),
        generate_text(201, 20, "bb").upper(),
        long_text,
        None,
        "",
        "12 + 3\n",
        "語",
    ]
    docs = with_conflicting_columns(documents(spark, texts, lang="wrong"))
    rows = sorted(identify_languages(docs.union(docs), tagger).collect())
    assert [row.lang_pred for row in rows[:12:2]] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in rows[1:12:2]] == pytest.approx(
        [1, 1, 0.75, 0, 0, 0], abs=0.02
    )
    assert rows[-1].lang_pred in tagger.languages


def test_filter_keeps_requested_languages_and_preserves_columns(spark, tagger):
    texts = [generate_text(1, 9, "aa"), generate_text(2, 9, "bb"), "1", None]
    docs = with_conflicting_columns(documents(spark, texts))
    assert filter_by_language(docs, tagger).collect() == docs.take(2)
    assert [
        row.doc_id for row in filter_by_language(docs, tagger, ("bb",)).collect()
    ] == [1]


def test_handles_empty_input_and_single_language(spark, tagger):
    empty_df = documents(spark, [])
    docs = documents(spark, ["kato"])
    assert identify_languages(empty_df, tagger).collect() == []
    untrained_tagger = fit_language_tagger(empty_df)
    assert identify_languages(docs, untrained_tagger).collect() == [(0, "und", 0)]
    assert filter_by_language(docs, untrained_tagger).count() == 1
    assert identify_languages(docs, fit_language_tagger(docs)).collect() == [
        (0, "aa", 1)
    ]
