"""URL filtering with explicit allow/block rules and a fallback to host reputation."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from panelcast.llm.shrinkage import Beta, compute_pooled_rate, estimate_prior_strength
from panelcast.operators.lookups import Lookup
from panelcast.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

Rules = Mapping[str, str] | DataFrame

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.pl",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)


@dataclass(frozen=True)
class ReputationSpec:
    """Configuration for blocking hosts by reputation.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.
    ``suffixes`` holds the public suffixes; use ``read_suffixes`` to load the full list.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Collection[str] = COMMON_SUFFIXES


def read_suffixes(path: str | os.PathLike) -> list[str]:
    """Read suffix rules from a local file in Public Suffix List format."""
    lines = map(str.split, Path(path).read_text(encoding="utf-8").splitlines())
    return [fields[0] for fields in lines if fields and not fields[0].startswith("//")]


def match_rules(pages: DataFrame, rules: Rules, *extra_cols: Column) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``ruling``.

    Rules map a host and path prefix, such as ``example.org/news/``, to 'allow' or 'block'. A rule
    matches URLs on that host or any subdomain whose path starts with the prefix. Ties in rule length
    go to the longer host. A URL that is null or has no ``://`` gets an empty host and path.

    A mapping is evaluated rule by rule without a shuffle, which suits a few dozen rules. For larger
    rule sets, pass a DataFrame with ``rule`` and ``ruling`` columns. In a DataFrame, null rules are
    ignored, and 'block' takes precedence if a rule is listed with both actions.
    """
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = _ascii_lower(regexp_extract(url, url_pattern, 1))
    path = regexp_extract(url, url_pattern, 2)
    parsed_urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), *extra_cols
    )
    return (_join_rules if isinstance(rules, DataFrame) else _match_inline_rules)(
        parsed_urls, rules
    )


def _match_inline_rules(located: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    _validate_rule_actions(rules.values())
    best_match = when(
        lit(False), struct(lit("").alias("rule"), lit("").alias("ruling"))
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(_ascii_lower(lit(f".{host}")))
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("ruling"))
        best_match = best_match.when(
            host_matches & col("path").startswith(slash + path), rule_struct
        )
    return located.select(
        "*", best_match["rule"].alias("rule"), best_match["ruling"].alias("ruling")
    )


def _join_rules(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining on each host suffix and then on path prefix.

    Only the prefix lengths used by a site's rules are checked, so the cost per URL doesn't grow
    with the number of rules, even if they are skewed toward one site.
    """
    rule, rules = col("rule"), rules.dropna(subset="rule")
    # Only two actions are valid, so three distinct values are enough to detect an invalid one.
    _validate_rule_actions(
        [row.ruling for row in rules.select("ruling").distinct().take(3)]
    )
    site = substring_index(rule, "/", 1)
    prefix = substr(rule, F.length(site) + 1).alias("prefix")
    rule_priority = struct(
        F.length(rule).alias("chars"), F.length(site).alias("depth"), "ruling", "rule"
    )
    rule_lookup = Lookup.of(
        rules.groupBy(_ascii_lower(site).alias("site"), prefix).agg(
            F.max(rule_priority).alias("fit")
        )
    )
    prefix_lengths = rule_lookup.table.groupBy("site").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = (
        rule_lookup.table.agg(F.max(_count_host_labels(col("site")))).first()[0] or 1
    )

    indexed_urls = checkpoint(located.withColumn("row", monotonically_increasing_id()))
    label_counts = sequence(
        lit(1), least(_count_host_labels(col("host")), lit(max_labels))
    )
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    candidates = Lookup.of(prefix_lengths).attach(
        indexed_urls.withColumn("site", explode(host_suffixes)), ["site"], ["row"]
    )
    path_prefixes = transform("lengths", lambda length: left("path", length))
    candidates = candidates.withColumn("prefix", explode_outer(path_prefixes)).drop(
        "lengths"
    )
    candidates = rule_lookup.attach(candidates, ["site", "prefix"], ["row"])
    best_matches = candidates.groupBy(*indexed_urls.columns).agg(
        F.max("fit").alias("fit")
    )
    return best_matches.select(*located.columns, "fit.rule", "fit.ruling")


def _validate_rule_actions(actions: Collection[str]) -> None:
    if unknown := set(actions) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must say {ALLOW!r} or {BLOCK!r}, not {sorted(unknown, key=str)}"
        )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def evaluate_urls(
    pages: DataFrame,
    rules: Rules,
    is_bad: Column | None = None,
    spec: ReputationSpec = ReputationSpec(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host metrics for each row.

    The verdict comes from the matching rule, falling back to ``compute_host_reputation``.
    ``is_bad`` is the page's label, or null if unknown. If it is omitted, pages are labelled by the
    rules they match.

    Pages without a host are allowed, have null metrics and don't contribute to reputation. A host
    whose lower bound equals the threshold is also allowed. Duplicate rows are counted separately,
    other columns are ignored, and empty input gives empty output. Page contents are never read.
    """
    if is_bad is None:
        matched = match_rules(pages, rules).withColumn("bad", col("ruling") == BLOCK)
    else:
        matched = match_rules(pages, rules, is_bad.cast("boolean").alias("bad"))
    scored = Lookup.of(compute_host_reputation(matched, spec)).attach(
        matched, ["host"], ["page_id"]
    )
    reputation_verdict = when(
        col("bad_rate_bound") > spec.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("ruling", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "bad_rate", "bad_rate_bound"
    )


def compute_host_reputation(
    pages: DataFrame, spec: ReputationSpec = ReputationSpec()
) -> DataFrame:
    """Compute the posterior mean and lower bound of the ``bad`` page rate for each ``host``.

    Priors propagate down a hierarchy: global, public suffix, registered domain, host. Each level's
    update excludes the counts of the level below, so no page is counted twice. Prior strengths are
    estimated from the data. A host with no labelled pages inherits its domain's estimate.
    """
    count_aggs = [count_if("bad").alias("bad"), F.count("bad").alias("seen")]
    sum_aggs = [F.sum("bad").alias("bad"), F.sum("seen").alias("seen")]
    hosts = pages.filter(col("host") != "").groupBy("host").agg(*count_aggs)
    hosts = checkpoint(
        hosts.withColumns(extract_domain_parts(col("host"), spec.suffixes))
    )
    domains = Lookup.of(hosts.groupBy("domain", "suffix").agg(*sum_aggs))
    suffixes = Lookup.of(domains.table.groupBy("suffix").agg(*sum_aggs))

    domain_lookup = domains.named("domain", "suffix", "domain_bad", "domain_seen")
    host_stats = domain_lookup.attach(hosts, ["domain", "suffix"], ["host"])
    host_stats = suffixes.named("suffix", "suffix_bad", "suffix_seen").attach(
        host_stats, ["suffix"], ["host"]
    )

    def subtract_counts(parent_prefix: str, child_prefix: str) -> list[Column]:
        return [
            col(f"{parent_prefix}{metric}") - col(f"{child_prefix}{metric}")
            for metric in ("bad", "seen")
        ]

    posterior = (
        Beta(
            lit(compute_pooled_rate(suffixes.table)),
            lit(estimate_prior_strength(suffixes.table)),
        )
        .updated(*subtract_counts("suffix_", "domain_"))
        .for_member(estimate_prior_strength(domains.table, ["suffix"]))
        .updated(*subtract_counts("domain_", ""))
        .for_member(estimate_prior_strength(hosts, ["domain"]))
        .updated(col("bad"), col("seen"))
    )
    lower_bound = posterior.lower_bound(spec.confidence)
    return host_stats.select(
        "host", posterior.mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def extract_domain_parts(
    host: Column, suffixes: Collection[str] = COMMON_SUFFIXES
) -> dict[str, Column]:
    """Extract a host's registered ``domain`` and public ``suffix``.

    User info, port and trailing dot are stripped. The longest matching suffix is used, at any depth.
    A wildcard rule '*.x' matches every name directly under x, and an exception rule '!a.x' excludes
    one of them. An IP address is its own domain and has an empty suffix.
    """
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")

    def get_last_labels(num_labels: Column | int) -> Column:
        return call_function("substring_index", hostname, lit("."), -lit(num_labels))

    rule_groups = defaultdict(list)
    for rule in suffixes:
        is_exception = rule.startswith("!")
        stem = rule.lstrip("!*.")
        rule_groups[
            is_exception, rule.count(".") + 1 - is_exception, stem.count(".") + 1
        ].append(stem)
    depths = [
        when(get_last_labels(num_labels).isin(stems), depth)
        for (_, depth, num_labels), stems in sorted(rule_groups.items(), reverse=True)
    ]
    depth = coalesce(*depths, lit(1))
    return {
        "domain": when(is_ip_address, hostname).otherwise(get_last_labels(depth + 1)),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(depth)),
    }
