"""Tests for the column-wise BWT and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelkit.llm.arrays import PackedTexts
from funnelkit.llm.collection_bwt import build_bwt, round_files, iter_suffix_rows
from funnelkit.llm.minimizers import split_into_chunks
from funnelkit.llm.substring_dedup import (
    deduplicated_substrings,
    remove_repeated_substrings,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Writer,
    make_documents_df,
    assign_ids,
    write_corpus,
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=8
    )
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings):
    strings.sort(key=len, reverse=True)
    lengths = range(1, len(strings[0]) + 1)
    columns = [np.array([s[-n] for s in strings if len(s) >= n]) for n in lengths]
    rounds_dir = tmp_path_factory.mktemp("rounds")
    with round_files(str(rounds_dir)) as files:
        bwt, lcp = build_bwt(columns, files)
    assert not list(rounds_dir.iterdir())

    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert bwt.tolist() == [strings[n][pos - 1] if pos else 0 for _, n, pos in suffixes]
    expected_lcp = [
        brute_force.common_prefix_length(prev[0], curr[0])
        for prev, curr in pairwise(suffixes)
    ]
    assert lcp.tolist() == [0, *expected_lcp]
    for length, rows in zip(lengths, iter_suffix_rows(bwt, list(map(len, columns)))):
        expected = [(n, len(s) - length) for n, s in enumerate(strings[: len(rows)])]
        assert [suffixes[row][1:] for row in rows] == expected


@pytest.mark.parametrize(("window", "anchor"), [(12, 3), (20, 11), (9, 9), (1, 1)])
def test_chunks_cover_each_window_once_and_duplicate_windows_share_a_key(
    window, anchor
):
    rng = Writer(window)
    texts = [
        rng.prose(12_000),
        "",
        "ab" * 50,
        "a" * 99,
        "".join(rng.choices("ab", k=3000)),
        "b",
    ]
    packed = PackedTexts.of(pa.array(texts))
    occurrences = defaultdict(list)
    for start, length, key, has_repeats in zip(
        *split_into_chunks(packed, window, anchor)
    ):
        for pos in range(start, start + length - window + 1):
            content = packed.data[pos : pos + window].tobytes()
            occurrences[content].append((pos, key, None if has_repeats else start))
    starts = [
        pos for a, b in pairwise(packed.offsets) for pos in range(a, b - window + 1)
    ]
    assert (
        sorted(pos for matches in occurrences.values() for pos, _, _ in matches)
        == starts
    )
    for matches in occurrences.values():
        assert len({key for _, key, _ in matches}) == 1
        unflagged = [
            chunk_start for _, _, chunk_start in matches if chunk_start is not None
        ]
        assert len(set(unflagged)) == len(unflagged)


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(400, 1 << 19), (50, 600)])
def test_substring_deduplication_matches_brute_force(spark, min_bytes, shard_bytes):
    rng = Writer(0)
    passage, original = rng.prose(90), rng.prose(500)
    texts = [
        f"{rng.prose(9)}{passage[rng.randrange(40) :]}{rng.prose(9)}" for _ in range(20)
    ]
    texts += [
        original,
        original,
        rng.reworded(original, 4),
        "é" * 300 + "ê",
        "ab " * 200 + "!",
    ]
    texts += [
        f"{rng.prose(30_000)} {passage}",
        (rng.prose(70) + "|") * 2,
        "ü" + passage,
    ]
    corpus = assign_ids([*texts, *EDGE_CASE_TEXTS])
    result_df = remove_repeated_substrings(
        make_documents_df(spark, corpus), min_bytes, shard_bytes
    )
    actual = {
        r.doc_id: (r.n_bytes, list(map(tuple, r.spans)), r.kept)
        for r in result_df.collect()
    }
    assert actual == brute_force.remove_repeated_bytes(corpus, min_bytes)


def test_shorter_repeats_are_reported_but_not_removed(spark):
    rng = Writer(1)
    passages = [rng.prose(n_words) for n_words in (20, 35, 52, 70, 150)]
    texts = [
        " ".join([rng.prose(5), *rng.sample(passages, 2), rng.prose(5)])
        for _ in range(12)
    ]
    corpus = assign_ids([*texts, rng.prose(300), "ab" * 150, *EDGE_CASE_TEXTS])
    rows = remove_repeated_substrings(
        make_documents_df(spark, corpus), note_bytes=200
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    }
    assert actual == brute_force.remove_repeated_bytes(corpus, 400)
    shorter_repeats = brute_force.remove_repeated_bytes(corpus, 200)
    assert all(
        list(map(tuple, row.noted)) == shorter_repeats[row.doc_id][1] for row in rows
    )


def test_removes_400_byte_repeats_and_keeps_399_byte_repeats(spark, tmp_path):
    shared = Writer(0).randbytes(200).hex()
    rows = enumerate([f"<{shared}>", f"[{shared}]", f"({shared[1:]})"])
    report_df = deduplicated_substrings(spark, write_corpus(tmp_path, documents=rows))
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("<>", "[]", f"({shared[1:]})")
    ]
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 402, 400, 1, hashes[0], 400),
        (1, 402, 400, 1, hashes[1], 400),
        (2, 401, 0, 0, hashes[2], 399),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, {})).isEmpty()
