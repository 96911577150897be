"""Test priority-queue BPE merging against a naive scan, and tokenization against SentencePiece."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from funnelkit.errors import OutputValidationError
from funnelkit.llm import piece_model
from funnelkit.llm.piece_model import PieceModel, merge_symbols
from funnelkit.llm.sentence_pieces import decode_ids, encode_texts, round_trip_digests
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    Writer,
    make_df,
    write_corpus,
)

EDGE_CASE_INPUTS = [
    " " * 37,
    "a" * 5000,
    "<s>x</s><unk><0x41>",
    "▁a ▁",
    " 1234.5\n\n漢字�",
]


@pytest.fixture(scope="module")
def library(piece_model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model_path)


@pytest.fixture(scope="module")
def model(piece_model_path) -> PieceModel:
    return PieceModel(Path(piece_model_path).read_bytes())


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak(text, costs):
    symbols = list(text)
    while pairs := [
        (costs[left + right], pos)
        for pos, (left, right) in enumerate(zip(symbols, symbols[1:]))
        if left + right in costs
    ]:
        pos = min(pairs)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert list(merge_symbols(text, costs)) == symbols


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | st.text("the rain.\n▁é=-1"), max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    actual = model.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [library.encode(text or "") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 35, 172, 198, 258]) | st.integers(0, 31_999))
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    actual = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert actual.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("ids", [[None], [-1], [32_000]])
def test_decode_rejects_out_of_vocabulary_ids(model, ids):
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([ids], pa.list_(pa.int32())))


def test_incorrect_merge_anywhere_in_batch_fails_validation(
    piece_model_path, monkeypatch
):
    monkeypatch.setattr(piece_model, "merge_symbols", lambda text, costs: text)
    with pytest.raises(OutputValidationError, match="second"):
        PieceModel(Path(piece_model_path).read_bytes()).encode(pa.array(["", "second"]))


def test_report_digests_match_sentencepiece(spark, tmp_path, library):
    writer = Writer(0)
    texts = [
        *(writer.prose(60) for _ in range(30)),
        writer.prose(250_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_INPUTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "another"), (None, "no id")]

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = library.encode(text or "")
        payloads = (",".join(map(str, ids)), library.decode(ids) if ids else "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data.encode()).hexdigest() for data in payloads),
        )

    report = round_trip_digests(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(report, [build_expected_row(*row) for row in rows])


def test_round_trip_restores_text_and_preserves_other_columns(spark, piece_model_path):
    rows = list(enumerate([Writer(1).prose(500), *EDGE_CASE_TEXTS]))
    docs = make_df(spark, "documents", rows).selectExpr(
        "*", "'old' AS ids", "'old' AS decoded"
    )
    decoded_df = decode_ids(encode_texts(docs, piece_model_path), piece_model_path)
    assert decoded_df.columns == ["doc_id", "n_chars", *CONFLICTING_COLUMNS, "decoded"]
    assert_rows(
        decoded_df,
        [
            (key, None, *["mine"] * len(CONFLICTING_COLUMNS), text or "")
            for key, text in rows
        ],
    )


def test_handles_invalid_utf8_null_id_lists_and_empty_input(
    spark, piece_model_path, library
):
    # Synthetic input that is not valid UTF-8.
    malformed_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert encode_texts(malformed_df, piece_model_path).first().ids == library.encode(
        "a�b"
    )
    assert (
        decode_ids(spark.sql("SELECT null AS ids"), piece_model_path).first().decoded
        == ""
    )
    assert encode_texts(make_df(spark, "documents", []), piece_model_path).isEmpty()
