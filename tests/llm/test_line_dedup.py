"""Test suffix array construction and line deduplication against brute-force references."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from funnelkit.llm.line_dedup import deduplicated_lines, remove_repeated_lines
from funnelkit.llm.suffix_array import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Writer,
    make_documents_df,
    assign_ids,
    write_corpus,
)


def collect_results(df) -> dict:
    return {
        r.doc_id: (r.text, r.n_removed_lines, r.n_removed_runs) for r in df.collect()
    }


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(0)
    common = rng.choices("ab", k=14)
    sequences = [
        common,
        common,
        common[:11] + list("c?cab"),
        list("a" * 12),
        list("abcabcab"),
    ]
    rows = [
        {"doc_id": doc_id, "place": position, "letter": letter}
        for doc_id, letters in enumerate(sequences)
        for position, letter in enumerate(letters)
    ]
    actual = build_suffix_array(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["letter"]
    )
    actual = sorted(actual.collect(), key=lambda row: row.rank)
    assert [row.rank for row in actual] == list(range(len(rows) - 1))
    symbols = {(row.doc_id, row.place): row.symbol for row in actual}
    suffixes = [
        [symbols[row.doc_id, pos] for pos in range(row.place, row.end)]
        for row in actual
    ]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        brute_force.common_prefix_length(*pair) for pair in pairwise([[], *suffixes])
    ]
    assert [row.lcp for row in actual] == expected_lcp


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 20), (3, 1)])
def test_repeated_line_removal_matches_brute_force(spark, min_lines, min_chars):
    writer = Writer(min_lines)
    lines = [
        "}",
        "end",
        " end\r",
        "",
        "ten chars.",
        *[writer.prose(6) for _ in range(6)],
    ]
    texts = [
        "\n".join(writer.choices(lines, k=writer.randint(1, 7))) for _ in range(120)
    ]
    long_text = "\n".join(f"line {number} of a long document" for number in range(300))
    corpus = assign_ids(
        [
            *texts,
            texts[0],
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            f"{long_text}\n{lines[-1]}",
        ]
    )
    docs = make_documents_df(spark, corpus)
    result = remove_repeated_lines(docs, min_lines, min_chars)
    assert result.columns == [*docs.columns, "n_removed_lines", "n_removed_runs"]
    assert collect_results(result) == brute_force.without_repeated_lines(
        corpus, min_lines, min_chars
    )


def test_short_line_is_removed_only_within_repeated_run(spark):
    notice = "All rights are reserved."
    long_line = "x" * 1_000_000
    corpus = {
        1: f"{notice}\nOk.\n{long_line}",
        2: f"Ok.\nNew.\n{long_line}",
        3: f"Hi.\n{notice}\n\nOk.\nBye.",
    }
    assert collect_results(remove_repeated_lines(make_documents_df(spark, corpus))) == {
        1: (corpus[1], 0, 0),
        2: ("Ok.\nNew.", 1, 1),
        3: ("Hi.\nBye.", 2, 1),
    }


def test_short_line_with_high_document_frequency_is_removed(spark, tmp_path):
    frequent = {n: f"Page {n}\nShare this" for n in range(20)}
    infrequent = {n: f"Yes.\nPage {n}\nYes." for n in range(20, 39)}
    data_dir = write_corpus(tmp_path, documents=(frequent | infrequent).items())
    unchanged = {n: (text, 0, 0) for n, text in (frequent | infrequent).items()}
    deduped = {n: (f"Page {n}", 1, 1) for n in range(1, 20)}
    assert collect_results(deduplicated_lines(spark, data_dir)) == unchanged | deduped


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, {})).isEmpty()
