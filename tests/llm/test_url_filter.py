"""Tests for URL filter rules and trust/distrust propagation on a synthetic host graph."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm.url_filter import Rule, apply_rules, filter_urls, propagate_trust
from tests.llm.corpora import make_df


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "x://WWW.Example.com/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, None),
        "x://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(make_df(spark, "pages", enumerate(cases))).collect()
    assert [row[1:] for row in sorted(rows)] == list(cases.values())


def test_rule_order_breaks_ties_and_long_urls_are_not_truncated(spark):
    host = "a." * 100_000 + "b.test"
    path = "/p/" + "x" * 1_000_000
    pages_df = make_df(spark, "pages", [(1, f"http://{host}{path}?q")])
    rules = [Rule("allow", "b.test", "/"), Rule("block", "test", "/p/")]
    assert apply_rules(pages_df, rules).first() == (1, host, path, "b.test/", "allow")
    assert apply_rules(pages_df, rules[::-1]).first() == (
        1,
        host,
        path,
        "test/p/",
        "block",
    )


def test_trust_and_distrust_match_power_iteration(spark):
    rng, size, steps = random.Random(0), 20, 6
    links = np.array(
        [[rng.choice([0] * 12 + [0.5, 1]) for _ in range(size)] for _ in range(size)]
    )
    links[1:, 0] = 1
    sources, targets = np.array(np.nonzero(links)).astype(str)
    edges = {"source": sources, "target": targets, "weight": links[links > 0]}
    seeds = {"host": ["3", "4", "0"], "is_trusted": [True, True, False]}
    result_df = propagate_trust(
        *(spark.createDataFrame(pa.table(t)) for t in (edges, seeds)), steps=steps
    )
    rows = {int(row.host): row for row in result_df.collect()}
    for column, matrix, seed_hosts in (
        ("trust", links, [3, 4]),
        ("distrust", links.T, [0]),
    ):
        scores = restart = np.isin(range(size), seed_hosts).astype(float)
        for _ in range(steps):
            scores = (
                restart
                + 0.85 * (scores / np.maximum((matrix > 0).sum(axis=1), 1)) @ matrix
            )
        assert [rows[host][column] for host in range(size)] == pytest.approx(
            scores, abs=1e-8
        )


def test_trust_propagation_runs_until_convergence(spark):
    size, n_seeds, damping = 14, 200, 0.5
    ring = [(str(host), str((host + 1) % size), 1.0) for host in range(size)]
    seed_edges = [(f"seed {i}", "0", 1.0) for i in range(n_seeds)]
    edges = spark.createDataFrame(
        ring + seed_edges, "source string, target string, weight double"
    )
    seeds = edges.filter("source LIKE 'seed%'").selectExpr(
        "source AS host", "true AS is_trusted"
    )
    trust = dict(
        propagate_trust(edges, seeds, damping).select("host", "trust").collect()
    )
    expected = n_seeds * damping ** np.arange(1, size + 1) / (1 - damping**size)
    assert [trust[str(host)] for host in range(size)] == pytest.approx(
        expected, abs=1e-3
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark,
):
    def make_html(*hosts: str) -> str:
        return "x" * 100_000 + "".join(
            f"<A class=b HREF='//{host}/p'>a</a>" for host in hosts
        )

    pages = [
        (1, "http://best-casino.test/", make_html("victim.test")),
        (2, "http://shill.test/", make_html("BEST-casino.test")),
        (3, "http://feeder.test/", make_html("shill.test")),
        (4, "http://news.test/", make_html("best-casino.test")),
        (5, "http://library.com/", make_html("news.test")),
        (6, "http://victim.test/", None),
        (6, "http://victim.test/", None),
        (7, "http://casino.com/", ""),
        (None, None, make_html("shill.test")),
    ]
    rows = filter_urls(make_df(spark, "pages", pages), steps=3).collect()
    assert len(rows) == len(pages)
    assert {row.page_id for row in rows if row.verdict == "block"} == {1, 2, 3, None}


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_df(spark, "pages", []), steps=1).isEmpty()
