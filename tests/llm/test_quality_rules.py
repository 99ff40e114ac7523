"""Tests for text metrics against a pure-Python reference, and for host blocking."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from panelcast.llm.quality_rules import (
    QualityRules,
    filter_by_quality,
    evaluate_quality,
    compute_text_metrics,
)
from panelcast.llm.shrinkage import Beta
from tests.llm import beta
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    unique_words = " ".join(map(str, range(40)))
    fragments = ["a ", "b ", "A\n", "<#>\r\n", "\n"]
    noisy_texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 5)]
    boundary_texts = [
        f"a b c d e {unique_words} a b c d e",
        f"a b c d e {unique_words[2:]} a b c d e",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "x " * 5,
        "x " * 6,
        generate_text(1, 60_000),
        "y " * 60_000,
        *boundary_texts,
    ]
    rows = sorted(
        evaluate_quality(with_conflicting_columns(documents(spark, texts))).collect()
    )
    assert [row[1:7] for row in rows] == [*map(plain_measures, texts)]
    assert [row.base_failed for row in rows[-2:]] == [False, True]


def test_drops_valid_documents_only_from_blocked_hosts(spark, either_join):
    host_counts = {"farm": (45, 50), "unlucky": (2, 3), None: (45, 50)}
    host_counts |= {f"site{n}": (n % 4, 30) for n in range(12)}
    rows = [
        (host, n < failures)
        for host, (failures, total) in host_counts.items()
        for n in range(total)
    ]
    doc_rows = [
        (n, "few" if failed else generate_text(n, 20), None, host)
        for n, (host, failed) in enumerate(rows)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA))
    filtered_df = filter_by_quality(docs)
    expected_ids = [
        n for n, (host, failed) in enumerate(rows) if not failed and host != "farm"
    ]
    assert (
        filtered_df.columns == docs.columns
        and sorted(row.doc_id for row in filtered_df.collect()) == expected_ids
    )


def test_host_blocking_matches_reference_posterior(spark):
    host_counts = {
        f"site{n}": (failures, 20)
        for n, failures in enumerate([0, 1, 2, 2, 5, 9, 12, 17, 20])
    }
    host_counts |= {"tiny": (2, 2), "large": (130, 200)}
    rows = [
        (None, "few" if n < failures else generate_text(n, 12), None, host)
        for host, (failures, total) in host_counts.items()
        for n in range(total)
    ]
    evaluated_df = evaluate_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    by_host = {row.host: row for row in evaluated_df.collect()}
    for host, counts in host_counts.items():
        posterior = beta.updated(beta.prior(host_counts.values()), counts)
        assert by_host[host].host_failure_rate == pytest.approx(
            posterior[0] / posterior.sum()
        )
        assert by_host[host].host_blocked == (beta.lower_bound(posterior) > 0.5)
    assert sum(row.host_blocked for row in by_host.values()) == 3


def test_lower_bound_equal_to_max_host_rate_passes(spark, monkeypatch):
    monkeypatch.setattr(Beta, "lower_bound", lambda self, confidence: lit(0.25))
    docs = documents(spark, [generate_text(1, 20)])
    results = (
        evaluate_quality(docs, QualityRules(max_host_rate=limit))
        for limit in (0.25, 0.2499)
    )
    assert [df.first().kept for df in results] == [True, False]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, generate_text(1, 20), None, None)] * 2 + [(None, None, None, None)]
    assert (
        filter_by_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
        == rows[:2]
    )
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_text_metrics_run_in_jvm_without_shuffle(spark, capsys):
    df = spark.range(3).selectExpr("string(id) AS text")
    df.select(compute_text_metrics(df.text, 5)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Generate", capsys.readouterr().out
    )
