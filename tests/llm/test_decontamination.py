"""Decontamination tests on synthetic benchmarks: exact distances and recall under random edits."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelkit.llm import decontamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Writer,
    make_documents_df,
    make_df,
    write_corpus,
)


def random_words(rng: Writer, count: int) -> str:
    return " ".join(rng.word() for _ in range(count))


def add_typos(rng: Writer, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert letters without changing whitespace."""
    chars = list(text)
    editable_indices = [
        i for i in range(1, len(text)) if " " not in text[i - 1 : i + 1]
    ]
    for i in rng.sample(editable_indices, num_edits):
        chars[i] = rng.choice(["", rng.choice("abcdé"), rng.choice("abcdé") + chars[i]])
    return "".join(chars)


@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(item, text):
    expected = brute_force.substring_distance(item, text)
    assert decontamination.substring_edit_distance(item, text) == expected


def test_recall_meets_target_up_to_max_edit_rate():
    rng = Writer(0)
    items = [random_words(rng, count) for count in [5, 8, 15, 20, 30, 60] * 8]
    detector = decontamination.ContaminationDetector(
        pa.array(items), edit_rate=0.1, recall=0.9
    )
    for rate, min_recall in ((0, 1), (0.05, 0.97), (0.1, 0.9)):
        variants = [add_typos(rng, item, int(rate * len(item))) for item in items * 10]
        texts = [
            f"{random_words(rng, rng.randint(1, 12))} {variant} end"
            for variant in variants
        ]
        matches = list(detector.find(pa.array(texts)))
        assert len(matches) >= min_recall * len(texts)
        assert all(
            text_idx % len(items) == item_idx for text_idx, item_idx, _ in matches
        )
        for text_idx, item_idx, distance in matches[::40]:
            assert distance == brute_force.substring_distance(
                items[item_idx], texts[text_idx]
            )


@pytest.mark.parametrize(
    "instead", ["", "x", "x{}"], ids=["deleted", "replaced", "inserted"]
)
def test_recall_meets_target_for_each_edit_type(instead):
    rng, texts = Writer(6), []
    items = [random_words(rng, count) for count in [5, 8, 15, 20, 30, 60] * 8]
    for item in items * 15:
        editable_indices = [
            i for i in range(1, len(item)) if " " not in item[i - 1 : i + 1]
        ]
        edit_indices = set(rng.sample(editable_indices, len(item) // 10))
        variant = "".join(
            instead.format(c) if i in edit_indices else c for i, c in enumerate(item)
        )
        texts.append(f"{random_words(rng, rng.randint(1, 12))} {variant} end")
    detector = decontamination.ContaminationDetector(
        pa.array(items), edit_rate=0.1, recall=0.9
    )
    matches = list(detector.find(pa.array(texts)))
    assert sum(
        text_idx % len(items) == item for text_idx, item, _ in matches
    ) >= 0.9 * len(texts)
    for text_idx, item, distance in matches[::60]:
        assert distance == brute_force.substring_distance(items[item], texts[text_idx])


def test_matches_are_independent_of_preceding_texts():
    rng = Writer(3)
    items = [random_words(rng, 25) for _ in range(20)]
    detector = decontamination.ContaminationDetector(
        pa.array(items), edit_rate=0.1, recall=0.9
    )
    texts = [add_typos(rng, item, len(item) // 10) for item in items * 10]
    results = [
        sorted(detector.find(pa.array(["x" * size, *texts]))) for size in (0, 7, 29)
    ]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) >= 0.9 * len(texts)


def test_detects_long_item_regardless_of_corrupted_span_position():
    rng = Writer(2)
    item = random_words(rng, 2000)
    detector = decontamination.ContaminationDetector(
        pa.array([item]), edit_rate=0.1, recall=0.9
    )
    texts = [
        item[:start] + "0" * 1000 + item[start + 1000 :] for start in (0, 5000, 10_000)
    ]
    matches = detector.find(pa.array([*texts, item[:9000]]))
    assert sorted(matches) == [(text_idx, 0, 1000) for text_idx in range(3)]


def test_detects_long_item_with_evenly_spaced_corruption():
    # The corrupted variant is synthetic test data.
    item = variant = random_words(Writer(4), 3600)
    for start in (i * (len(item) - 143) // 15 for i in range(16)):
        variant = variant[:start] + "0" * 143 + variant[start + 143 :]
    detector = decontamination.ContaminationDetector(
        pa.array([item]), edit_rate=0.11, recall=0.9
    )
    assert list(detector.find(pa.array([variant]))) == [(0, 0, 16 * 143)]


def test_short_items_match_on_word_boundaries():
    items = ["Red fox", "red, fox!", "赤い狐", "?!", ""]
    texts = [
        "A RED fox.",
        "red fox",
        "tired fox",
        "red foxes",
        "red fix",
        "あの赤い狐だ",
        None,
    ]
    detector = decontamination.ContaminationDetector(
        pa.array(items), edit_rate=0.1, recall=0.9
    )
    expected = [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0), (5, 2, 0)]
    assert sorted(detector.find(pa.array(texts))) == expected


def test_short_items_match_within_one_edit():
    rng = Writer(9)
    items = [random_words(rng, 9).replace(" ", "")[:size] for size in range(10, 18)]
    texts = [
        f"so {add_typos(rng, item, edits)} on"
        for item in items * 5
        for edits in (0, 1, 2)
    ]
    expected = [
        (text_idx, item_idx, distance)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (distance := brute_force.substring_distance(item, text)) <= 1
    ]
    detector = decontamination.ContaminationDetector(
        pa.array(items), edit_rate=0.1, recall=0.9
    )
    assert sorted(detector.find(pa.array(texts))) == expected


def test_item_longer_than_block_is_verified_in_full(spark):
    item = random_words(Writer(5), 200)
    docs_df = make_documents_df(
        spark, {1: item, 2: "0" * 50 + item[50:], 3: item[:800]}
    )
    benchmark_df = make_df(spark, "benchmark", [(7, item)])
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_chars=700
    )
    assert sorted(map(tuple, matches_df.collect())) == [(1, 7, 0), (2, 7, 50)]


def test_reports_and_removes_only_documents_within_edit_rate(spark):
    rng = Writer(1)
    first, second = (random_words(rng, 30) for _ in range(2))
    items = [(1, first), (1, first), (2, second), (None, second)]
    items += [(3, "one two"), (4, None), (5, "")]
    contaminated = {
        10: first,
        11: f"{rng.prose(100_000)} {first.upper().replace(' ', ',  ')}!",
        12: f"{second[:50]}#{second[50:]} and {first}",
    }
    clean = {20: first[:100], 21: first[100:], 22: add_typos(rng, first, 60)}
    docs_df = make_documents_df(
        spark, contaminated | clean | dict(enumerate(EDGE_CASE_TEXTS))
    )
    benchmark_df = make_df(spark, "benchmark", items)
    matches = decontamination.find_contamination(
        docs_df, benchmark_df, block_chars=400
    ).collect()
    expected = {(10, 1, 0), (11, 1, 0), (12, 1, 0), (12, 2, 1), (12, None, 1)}
    short_item_doc_id = EDGE_CASE_TEXTS.index("one two three")
    expected.add((short_item_doc_id, 3, 0))
    assert set(map(tuple, matches)) == expected and len(matches) == len(expected)
    clean_df = decontamination.remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    clean_edge_case_ids = [
        i for i in range(len(EDGE_CASE_TEXTS)) if i != short_item_doc_id
    ]
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        *clean_edge_case_ids,
        *clean,
    ]


def test_blocks_are_indexed_on_executors_and_searched_in_one_scan(spark, monkeypatch):
    rng = Writer(7)
    items = [random_words(rng, 10) for _ in range(20)]
    texts = {
        n: f"{random_words(rng, 5)} {add_typos(rng, items[n], n % 2)}"
        for n in range(12)
    }
    distances = {
        (doc_id, item_id, brute_force.substring_distance(item, text))
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
    }
    scans = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination, "stored", lambda df: scans.append(df) or original_stored(df)
    )
    # Python workers import the module separately, so this disables indexing on the driver only.
    monkeypatch.setattr(decontamination, "EditIndex", None)
    matches_df = decontamination.find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, "benchmark", list(enumerate(items))),
        block_chars=sum(map(len, items)) // 9,
    )
    expected = {row for row in distances if row[2] <= len(items[row[1]]) // 10}
    assert set(map(tuple, matches_df.collect())) == expected and len(expected) == len(
        texts
    )
    assert len(scans) == 1


def test_detects_item_in_current_or_earlier_text(spark):
    item = random_words(Writer(8), 10)
    docs_df = make_documents_df(spark, {1: item, 2: None, 3: "clean", 4: item})
    earlier_df = make_documents_df(
        spark, {1: "clean", 2: item, 3: "clean too", 5: item}
    )
    benchmark_df = make_df(spark, "benchmark", [(7, item)])
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, earlier=earlier_df
    )
    assert sorted(map(tuple, matches_df.collect())) == [(1, 7, 0), (2, 7, 0), (4, 7, 0)]


def test_report_breaks_distance_ties_by_smallest_item_id(spark, tmp_path):
    items = [(9, "red fox"), (4, "grey owl")]
    data_dir = write_corpus(
        tmp_path, documents=[(1, "red fox, grey owl")], benchmark=items
    )
    report_df = decontamination.contamination_report(spark, data_dir)
    assert list(map(tuple, report_df.collect())) == [(1, True, 2, 4, 0)]


def test_report_flags_match_substring_search_on_sample_data(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = [row.text for row in benchmark_df.collect()]
    expected = {
        row.doc_id: any(item in row.text for item in items) for row in docs_df.collect()
    }
    report_df = decontamination.contamination_report(spark, sample_dir)
    assert dict(report_df.select("doc_id", "contaminated").collect()) == expected


def test_empty_benchmark_or_corpus_has_no_contamination(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a")])
    report_df = decontamination.contamination_report(spark, data_dir)
    assert list(map(tuple, report_df.collect())) == [(1, False, 0, None, None)]
    benchmark_df = make_df(spark, "benchmark", [(1, "a sufficiently long item")])
    assert decontamination.find_contamination(
        make_documents_df(spark, {}), benchmark_df
    ).isEmpty()
