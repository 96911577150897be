"""Test tokenization and sequence packing with hand-computed plans and token ID round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelkit.llm import packing
from funnelkit.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Writer,
    make_documents_df,
    assign_ids,
    write_corpus,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer_path, name):
    definition = Path(tokenizer_path).with_name(name).read_text(encoding="utf-8")
    parts = [
        *" \n\t\r.,!'\"a1Zé×-\u00a0\u2003\u0085\U0001f600",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected


def test_task_frees_memory_then_tokenizes_in_small_batches(tokenizer_path, monkeypatch):
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    events = []
    monkeypatch.setattr(packing, "return_freed_memory", lambda: events.append("freed"))
    text = "one more word " * 1000
    batch = pa.record_batch({"doc_id": range(250), "text": [text] * 250})
    for chunks in packing._chunk_batches(iter([batch]), definition, 1024, 2):
        events.append(chunks)
    assert events[0] == "freed"
    assert (
        max(len(chunks["doc_id"].unique()) for chunks in events[1:]) * len(text) < 1.1e6
    )
    ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    actual = b"".join(pa.Table.from_batches(events[1:])["ids"].to_pylist())
    assert actual == np.array([*ids, 2], "<u4").tobytes() * 250


def test_best_two_fit_saves_a_bin_over_first_fit():
    # First-fit decreasing needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    plan = list(packing.best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, capacity=10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_bin_fill_matches_exhaustive_pair_search(lengths):
    unpacked = Counter(lengths)
    for pattern, repeats in packing.best_two_fit(Counter(lengths), capacity=30):
        greedy, remaining = [], []
        for length in sorted(unpacked.elements(), reverse=True):
            (greedy if sum(greedy) + length <= 30 else remaining).append(length)
        pairs = combinations(remaining, 2) if len(greedy) > 1 else ()
        fills = [sum(greedy), *(sum(greedy[:-1]) + sum(pair) for pair in pairs)]
        assert sum(pattern.elements()) == max(fill for fill in fills if fill <= 30)
        unpacked -= Counter(list(pattern.elements()) * repeats)
    assert not unpacked


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_packs_all_items_with_few_bin_patterns(histogram):
    plan = list(packing.best_two_fit(histogram, capacity=40))
    packed = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 40
        packed.update({length: count * repeats for length, count in pattern.items()})
    assert packed == histogram
    assert len(plan) <= 6 * 40


def test_sequences_contain_all_token_ids_without_gaps(spark, tokenizer_path):
    writer = Writer(0)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [writer.prose(writer.randint(1, 30)) for _ in range(200)]
    corpus = assign_ids(
        [*texts, " a" * 63, " a" * 64, writer.prose(20_000), *EDGE_CASE_TEXTS]
    )
    chunks = packing.tokenize_and_chunk(
        make_documents_df(spark, corpus), tokenizer_path, capacity=64
    )
    packed = packing.pack_chunks(chunks, capacity=64)
    restored = defaultdict(list)
    sequences = defaultdict(list)
    for row in sorted(packed.collect()):
        assert row.start == len(restored[row.doc_id])
        assert row.length == 64 or row.piece == 0
        restored[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length, row.ids))
    assert restored == {
        key: [*tokenizer.encode(text or "").ids, 2] for key, text in corpus.items()
    }

    assembled = packing.assemble_sequences(packed).collect()
    assert sorted(row.sequence_id for row in assembled) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(map(len, restored.values())) / 64
    for row in assembled:
        offsets, lengths, ids = zip(*sorted(sequences[row.sequence_id]))
        assert offsets == tuple(accumulate(lengths, initial=0))[:-1]
        assert row.ids == b"".join(ids) and sum(lengths) <= 64


def test_layout_replaces_token_ids_with_checksum(spark, tmp_path, tokenizer_path):
    data_dir = write_corpus(tmp_path, documents=[(7, None)])
    (row,) = packing.packed_documents(spark, data_dir, tokenizer_path).collect()
    assert tuple(row) == (7, 0, 0, 1, zlib.crc32(b"\2\0\0\0"), 0, 0)


def test_empty_input_returns_no_rows_and_oversized_chunks_raise(spark, tokenizer_path):
    assert packing.build_packing_layout(
        make_documents_df(spark, {}), tokenizer_path
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
