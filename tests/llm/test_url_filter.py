"""Tests for URL rule matching and host reputation scoring, using synthetic URLs."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from panelcast.llm.jobs import URL_RULES
from panelcast.llm.shrinkage import MAX_STRENGTH, Beta, estimate_prior_strength
from panelcast.llm.url_filter import (
    ReputationSpec,
    extract_domain_parts,
    evaluate_urls,
    match_rules,
    read_suffixes,
)
from tests.llm import beta
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "rule string, ruling string"

EXPECTED_BY_URL = {
    "https://WWW.Example.ORG/es/1?x=/y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/15#top": (
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "x://com/de/\nnext://a": ("com", "/de/\nnext://a", "com/de/", "block"),
    "http://a.org?q=/": ("a.org", "", None, "allow"),
    "http://Éorg/": ("Éorg", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://b.com/fr/{'x' * 100_000}": (
        "b.com",
        f"/fr/{'x' * 100_000}",
        "com/fr/",
        "allow",
    ),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages = spark.createDataFrame([*enumerate(EXPECTED_BY_URL)] * 2, PAGE_SCHEMA)
    rows = (
        evaluate_urls(with_conflicting_columns(pages), URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in rows[::2]] == [*EXPECTED_BY_URL.values()] and rows[
        ::2
    ] == rows[1::2]


def test_large_rules_dataframe_behaves_like_rules_dict(spark, either_join):
    bulk_rules = spark.range(50_000).selectExpr(
        "concat('example.org/item/', id, '/')", "'block'"
    )
    edge_cases = [(None, "block"), ("com/de/", "allow"), ("Shop.Example", "block")]
    rules = spark.createDataFrame([*URL_RULES.items(), *edge_cases], RULE_SCHEMA).union(
        bulk_rules
    )
    expected = EXPECTED_BY_URL | {
        "http://example.org/item/7/": (
            "example.org",
            "/item/7/",
            "example.org/item/7/",
            "block",
        ),
        "http://a.b.shop.example": ("a.b.shop.example", "", "Shop.Example", "block"),
    }
    pages = with_conflicting_columns(
        spark.createDataFrame([*enumerate(expected)] * 2, PAGE_SCHEMA)
    )
    rows = evaluate_urls(pages, rules).orderBy("page_id").collect()
    assert [row[1:5] for row in rows[::2]] == [*expected.values()] and rows[
        ::2
    ] == rows[1::2]


def test_match_rules_accepts_empty_table_and_rejects_null_ruling(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], PAGE_SCHEMA)
    assert match_rules(pages, spark.createDataFrame([], RULE_SCHEMA)).first()[3:] == (
        None,
        None,
    )
    with pytest.raises(ValueError, match="None"):
        match_rules(pages, spark.createDataFrame([("org/", None)], RULE_SCHEMA))


def test_reputation_requires_evidence_and_propagates_to_unseen_hosts(
    spark, either_join
):
    host_counts = {f"h{n}.spam.example": (19, 20) for n in range(6)}
    host_counts |= {f"h{n}.site{n % 5}.example": (1, 20) for n in range(20)}
    host_counts |= {"new.spam.example": (0, 0), "new.site0.example": (0, 0)}
    host_counts |= {"once.site1.example": (1, 1)}
    rows = [
        (f"http://{host}/", n < n_bad if n < n_seen else None)
        for host, (n_bad, n_seen) in host_counts.items()
        for n in range(n_seen + 1)
    ]
    pages = spark.createDataFrame(
        [(None, *row) for row in rows], f"{PAGE_SCHEMA}, spam boolean"
    )
    results = evaluate_urls(pages, {"h0.spam.example/": "allow"}, col("spam")).collect()
    blocked_hosts = {row.host for row in results if row.verdict == "block"}
    assert blocked_hosts == {host for host in host_counts if "spam" in host} - {
        "h0.spam.example"
    }
    assert len(results) == len(rows)


def test_estimate_prior_strength_recovers_simulated_value(spark):
    rng = np.random.default_rng(0)
    n_seen = rng.integers(1, 200, 3000)
    n_bad = rng.binomial(n_seen, rng.beta(4, 16, len(n_seen)))
    counts_df = spark.createDataFrame(
        [*zip(n_bad.tolist(), n_seen.tolist())], "bad long, seen long"
    )
    assert estimate_prior_strength(counts_df) == pytest.approx(20, rel=0.1)
    assert (
        estimate_prior_strength(counts_df.selectExpr("seen AS bad", "4 * seen AS seen"))
        == MAX_STRENGTH
    )


@pytest.mark.parametrize("confidence", [0.5, 0.95, 0.99])
def test_lower_bound_matches_quantile_of_skewed_and_narrow_posteriors(
    spark, confidence
):
    shapes = [
        (2.9, 0.6),
        (2.7, 0.3),
        (1.0, 1.0),
        (0.05, 3.0),
        (40.0, 900.0),
        (3e10, 7e10),
    ]
    posterior = Beta(expr("bad / (bad + good)"), expr("bad + good"))
    df = spark.createDataFrame(shapes, "bad double, good double")
    for bad, good, bound in df.withColumn(
        "bound", posterior.lower_bound(confidence)
    ).collect():
        samples = np.random.default_rng(0).beta(bad, good, 2_000_000)
        assert (samples > bound).mean() == pytest.approx(confidence, abs=0.001)


def test_lower_bound_handles_means_near_zero_and_one(spark):
    bounds = [
        Beta(lit(mean), lit(100.0)).lower_bound(0.95) for mean in (1e-12, 1 - 1e-12)
    ]
    assert list(spark.range(1).select(*bounds).first()) == pytest.approx([0, 1])


def test_extracts_domain_and_suffix(spark):
    expected = {
        "a.b.example.org": ("example.org", "org"),
        "me@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    assert {
        r[0]: r[1:]
        for r in hosts.withColumns(extract_domain_parts(col("host"))).collect()
    } == expected


def test_evaluate_urls_accepts_empty_inputs_and_rejects_invalid_ruling(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], PAGE_SCHEMA)
    assert evaluate_urls(pages.limit(0), URL_RULES).collect() == []
    assert evaluate_urls(pages, {}).first()[3:5] == (None, "allow")
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(pages, {"org/": "deny"})


def test_hierarchical_posteriors_match_reference_implementation(spark):
    rng, host_counts = np.random.default_rng(3), {}
    for (suffix, alpha), domain in product(
        {"aa": 1, "bb": 4, "cc": 20}.items(), "defg"
    ):
        domain_rate = rng.beta(alpha, 4)
        for host, n_seen in zip("hij", rng.integers(0, 40, 3).tolist()):
            host_rate = rng.beta(8 * domain_rate + 0.1, 8.1 - 8 * domain_rate)
            host_counts[suffix, domain, host] = (
                int(rng.binomial(n_seen, host_rate)),
                n_seen,
            )

    def sum_subtree(path):
        return beta.sum_counts(
            counts for key, counts in host_counts.items() if key[: len(path)] == path
        )

    def get_child_counts(path):
        children = {
            key[: len(path) + 1] for key in host_counts if key[: len(path)] == path
        }
        return [sum_subtree(child) for child in children]

    pages = [
        (None, f"http://{'.'.join(reversed(key))}/", is_spam)
        for key, (n_bad, n_seen) in host_counts.items()
        for is_spam in [None, *(n < n_bad for n in range(n_seen))]
    ]
    pages = spark.createDataFrame(pages, f"{PAGE_SCHEMA}, spam boolean")
    rows_by_host = {
        row.host: row for row in evaluate_urls(pages, {}, col("spam")).collect()
    }
    for key in host_counts:
        shapes, row = (
            beta.prior(get_child_counts(())),
            rows_by_host[".".join(reversed(key))],
        )
        for depth in (1, 2):
            shapes = beta.updated(
                shapes, sum_subtree(key[:depth]) - sum_subtree(key[: depth + 1])
            )
            prior_strength = beta.strength(
                map(get_child_counts, {other[:depth] for other in host_counts})
            )
            shapes *= prior_strength / (shapes.sum() + prior_strength + 1)
        shapes = beta.updated(shapes, host_counts[key])
        assert row.bad_rate == pytest.approx(shapes[0] / shapes.sum())
        assert row.bad_rate_bound == pytest.approx(beta.lower_bound(shapes), abs=0.005)
        assert (row.verdict == "block") == (row.bad_rate_bound > 0.5)

    max_bound = max(row.bad_rate_bound for row in rows_by_host.values())
    at_threshold_df = evaluate_urls(
        pages, {}, col("spam"), ReputationSpec(max_bad_rate=max_bound)
    )
    assert max_bound > 0.5 and at_threshold_df.filter("verdict = 'block'").isEmpty()


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    rules = {"org/news/": "block", "a.org/new": "allow"}
    pages = spark.createDataFrame([(1, "http://a.org/news/1")], PAGE_SCHEMA)
    for rules_input in (rules, spark.createDataFrame(rules.items(), RULE_SCHEMA)):
        assert match_rules(pages, rules_input).first().rule == "a.org/new"


def test_suffix_list_supports_any_depth_wildcards_and_exceptions(spark, tmp_path):
    suffix_list = "// made up for the test\n\npages.aa\neu.cloud.pages.aa ignored\n*.bb\n!www.bb\n"
    (tmp_path / "suffixes.dat").write_text(suffix_list)
    expected = {
        "x.y.aa": ("y.aa", "aa"),
        "x.y.pages.aa": ("y.pages.aa", "pages.aa"),
        "x.y.eu.cloud.pages.aa": ("y.eu.cloud.pages.aa", "eu.cloud.pages.aa"),
        "x.y.any.bb": ("y.any.bb", "any.bb"),
        "x.www.bb": ("www.bb", "bb"),
    }
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    result_df = hosts.withColumns(
        extract_domain_parts(col("host"), read_suffixes(tmp_path / "suffixes.dat"))
    )
    assert {row.host: row[1:] for row in result_df.collect()} == expected
