"""URL filtering based on allow/block rules and host reputation in the link graph.

Trust propagates from trusted hosts along outgoing links (TrustRank; Gyöngyi et al., 2004). Distrust
propagates backwards from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and
Raj, 2006). Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import total
from funnelkit.llm.corpus import read_corpus_table, text_or_empty
from funnelkit.llm.runtime import stored
from funnelkit.llm.skew import SALT_MASK, join_salted_groups, salted, collect_salt_mask
from funnelkit.operators.records import union_by_name


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult content, drug sales or spam.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 5


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))


def apply_rules(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    Ties go to the first rule listed. A ``url`` that is null or has no ``://`` yields an empty host
    and path. Rule and verdict are null if no rule matches.
    """
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed_urls.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def build_host_edges(pages: DataFrame, site_weight: float = 0.5) -> DataFrame:
    """Build ``source`` to ``target`` host edges with ``weight`` 1 from the links in ``html``.

    Each page's host also gets a bidirectional edge of ``site_weight`` to its parent domain, unless
    that is a top-level domain, so hosts on the same site share part of their reputation.
    """
    host = extract_host(text_or_empty("url"))
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select(host.alias("source"), F.explode(targets).alias("target"))
    domain = F.regexp_extract("host", r"^[^.]*\.([^.]+\..*[a-z].*)$", 1)
    site_edges = (
        pages.select(host.alias("host"))
        .withColumn("domain", domain)
        .selectExpr("stack(2, host, domain, domain, host) AS (source, target)")
    )
    return (
        links.withColumns(
            {"target": _ascii_lower(F.col("target")), "weight": F.lit(1.0)}
        )
        .unionByName(site_edges.withColumn("weight", F.lit(site_weight)))
        .filter("source != target AND source != '' AND target != '' AND weight > 0")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` as two personalised PageRanks sharing joins.

    ``seeds`` has ``host`` and ``is_trusted`` columns. Each seed has an unnormalised restart weight
    of 1, so scores stay comparable as the graph grows. A host's score is split evenly across its
    edges, and each contribution is scaled by the edge's ``weight``, capped at 1.

    Iteration stops once no score increases by more than ``tolerance``, or after at most ``steps``
    iterations if given. Unreached hosts either score 0 or are missing from the result.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "scores settle only with a damping below 1 and a tolerance above 0"
        )
    keys = ["is_trusted", "host"]
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (is_trusted, host, next)"
    directed_edges = stored(
        salted(edges.selectExpr(bidirectional_expr, "weight"), "next")
    )
    hosts = stored(
        union_by_name([directed_edges, seeds.select(*keys, F.lit(1.0).alias("score"))])
        .groupBy(keys)
        .agg(
            F.max("score").alias("score"),
            F.count("next").alias("degree"),
            collect_salt_mask(),
        )
    )
    scores = hosts.withColumn("gain", F.col("score"))
    transition_weight = damping * F.expr("if(weight > 1, 1, weight) / degree")
    for step in islice(count(1), steps):
        contributions = join_salted_groups(
            directed_edges, scores.filter("score > 0"), keys
        ).select(
            "is_trusted",
            F.col("next").alias("host"),
            *[
                (transition_weight * F.col(name)).alias(name)
                for name in ("score", "gain")
            ],
        )
        scores = (
            union_by_name([hosts, contributions])
            .groupBy(keys)
            .agg(
                *[F.sum(name).alias(name) for name in ("score", "gain")],
                *[F.max(name).alias(name) for name in ("degree", SALT_MASK)],
            )
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = stored(scores)
            if scores.filter(F.col("gain") > tolerance).isEmpty():
                break
    return scores.groupBy("host").agg(
        F.round(total("score", F.col("is_trusted")), 9).alias("trust"),
        F.round(total("score", ~F.col("is_trusted")), 9).alias("distrust"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = 0.25,
    steps: int | None = None,
) -> DataFrame:
    """Return the :func:`apply_rules` columns with a verdict and host scores for every page.

    A host is a blocked seed if its name contains one of ``blocked_words`` or the rules block most
    of its pages. Otherwise it is a trusted seed if they allow most. A page with no matching rule is
    blocked if its host's distrust exceeds its trust by at least ``threshold``, or if it has no
    host. Duplicate rows are kept, and null ``html`` is treated as having no links.
    """
    rule_results = salted(apply_rules(pages, rules), "page_id", "path")
    hosts = stored(
        rule_results.groupBy("host").agg(
            F.expr("2 * count_if(verdict = 'allow') > count(*) AS mostly_allowed"),
            F.expr("2 * count_if(verdict = 'block') > count(*) AS mostly_blocked"),
            collect_salt_mask(),
        )
    )
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    is_blocked = F.col("mostly_blocked") | F.arrays_overlap(
        F.split("host", "[^a-z]+"), blocklist
    )
    seeds = hosts.filter(is_blocked | F.col("mostly_allowed")).withColumn(
        "is_trusted", ~is_blocked
    )
    host_scores = (
        hosts.select("host", SALT_MASK)
        .join(
            propagate_trust(build_host_edges(pages), seeds, steps=steps), "host", "left"
        )
        .fillna(0.0, ["trust", "distrust"])
    )
    is_suspect = (F.col("host") == "") | (
        F.col("distrust") - F.col("trust") >= threshold
    )
    verdict = F.coalesce("verdict", F.when(is_suspect, "block").otherwise("allow"))
    return join_salted_groups(rule_results, host_scores, ["host"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to the link graph."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
