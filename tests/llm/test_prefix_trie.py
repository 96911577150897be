"""Test the trie against brute-force prefix enumeration. All conversation turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelkit.llm.prefix_trie import build_trie, number_turns, build_trie_report
from funnelkit.llm.trie_forest import TURN_BYTES, Branch, contract
from tests.comparison import assert_rows
from tests.inspection import session_settings
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def make_leaves(words: list[str]) -> list[Branch]:
    """Build sorted leaves. Each letter is a turn whose token count is its character code."""
    return [
        Branch(
            "".join(letter * TURN_BYTES for letter in word).encode(),
            list(word.encode()),
            len(word),
            words.index(word),
            count,
        )
        for word, count in sorted(Counter(words).items())
    ]


def generate_conversations(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id * 7 - 20,
            turn * 2,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["a", "bé"]),
        )
        for conv_id in range(count)
        for turn in range(rng.randint(1, 6))
    ]


@given(st.lists(st.text("abc", max_size=5), min_size=1, max_size=30), st.integers(1, 9))
def test_batched_contraction_matches_single_pass(words, batch_size):
    branches = make_leaves(words)
    finalized = []
    forests = []
    for start in range(0, len(branches), batch_size):
        batch_nodes, forest = contract(
            branches[start : start + batch_size], is_whole=False
        )
        finalized = finalized + batch_nodes
        forests = forests + forest
    finalized += contract(forests, is_whole=True)[0]
    expected, remaining = contract(make_leaves(words), is_whole=True)
    assert not remaining
    assert sorted(map(repr, finalized)) == sorted(map(repr, expected))


def test_contracted_forest_size_is_bounded_by_depth():
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(2000)]
    assert len(contract(make_leaves(words), is_whole=False)[1]) <= 2 * 4 + 1


def test_edge_case_conversations_match_brute_force(spark):
    rows = [*generate_conversations(0, 40), (None, 0, "user", "no conversation")]
    rows += [
        (1000 + key, 0, None, text) for key, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (2000, 5, "user", "a"),
        (2000, None, "bot", "a"),
        *[(2001, 0, "user", "a")] * 2,
    ]
    rows += [
        (2002, 0, "ab", "c"),
        (2003, 0, "a", "bc"),
        (2004, 1, "b", "x"),
        (2004, 1, "a", "bc"),
    ]
    rows += [
        (2**40 + key, 0, "user", "long " * 400_000 + end)
        for key, end in enumerate("xxy")
    ]
    conv_ids_df = spark.sql("SELECT explode(array(-99, -99, 2000, null)) AS conv_id")
    report = build_trie_report(
        number_turns(make_df(spark, "conversations", rows)), conv_ids_df
    )
    assert_rows(
        report, brute_force.trie_nodes({**brute_force.ordered_turns(rows), -99: []})
    )
    assert {dtype for _, dtype in report.dtypes[:-1]} == {"bigint"}


def test_forests_are_merged_over_several_levels(spark):
    rows = generate_conversations(1, 300)
    conversations = brute_force.ordered_turns(rows)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        nodes, terminals = build_trie(
            number_turns(make_df(spark, "conversations", rows)), fan_in=2
        )
    assert_rows(nodes, [node[:-1] for node in brute_force.trie_nodes(conversations)])
    assert_rows(
        terminals,
        [
            (
                key,
                min(
                    k
                    for k, other in conversations.items()
                    if other[: len(turns)] == turns
                ),
                len(turns),
            )
            for key, turns in conversations.items()
        ],
    )


def test_hot_keys_do_not_change_results(spark, hot_keys):
    rows = generate_conversations(2, 25) + [
        (key, turn, "user", "a") for key in range(500, 560) for turn in (0, 1)
    ]
    report = build_trie_report(number_turns(make_df(spark, "conversations", rows)))
    assert_rows(report, brute_force.trie_nodes(brute_force.ordered_turns(rows)))


def test_long_conversations_share_prefix_nodes(spark):
    prefix_len, length = 5000, 10_000
    rows = [
        (key, turn, "user", "same" if turn < prefix_len else str(key))
        for key in (1, 2)
        for turn in range(length)
    ]
    nodes, _ = build_trie(
        number_turns(make_df(spark, "conversations", rows)), tokens=F.lit(3)
    )
    prefix_nodes = [
        (
            1,
            d,
            1 if d else None,
            2,
            1 + (d == prefix_len),
            2,
            3 * (prefix_len - max(d, 1) + 1),
        )
        for d in range(prefix_len + 1)
    ]
    suffix_nodes = [
        (key, d, key if d > prefix_len + 1 else 1, 1, int(d < length), 1, 0)
        for key in (1, 2)
        for d in range(prefix_len + 1, length + 1)
    ]
    assert_rows(nodes, prefix_nodes + suffix_nodes)


def test_empty_input_returns_no_nodes_and_invalid_fan_in_raises(spark):
    turns = number_turns(make_df(spark, "conversations", []))
    assert build_trie_report(turns).isEmpty()
    with pytest.raises(ValueError, match="two forests"):
        build_trie(turns, fan_in=1)
