"""Test the pipeline end to end on a corpus that exercises every stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from funnelkit.llm.runtime import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, make_documents_df, write_corpus


def test_each_stage_removes_its_target_text(spark, tmp_path, tokenizer_path):
    writer = Writer(0)
    clean = [f"{writer.prose(150)}\n{writer.prose(20)}" for _ in range(40)]
    noisy = [text.upper().replace(" ", "!! ") for text in clean[:15]]
    footer = clean[0].split("\n")[1]
    benchmark_item = writer.prose(25)
    unique_text = writer.prose(150)
    injected_docs = {
        100: clean[1],
        101: f"{unique_text}\n{footer}",
        102: clean[2].replace("\n", " so\nSo "),
        103: f"{writer.prose(70)} {benchmark_item}\n{writer.prose(70)}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[*enumerate(clean + noisy), *injected_docs.items()],
        labels=[(n, int(n < len(clean))) for n in range(len(clean + noisy))],
        benchmark=[(1, benchmark_item)],
    )
    token_ids = defaultdict(list)
    for chunk in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == dict(enumerate(clean)) | {101: unique_text}


def test_drops_near_duplicates_that_diverge_after_line_dedup(spark, tmp_path):
    writer, texts = Writer(2), {}
    for source_id in (10, 20, 30):
        lines = [writer.prose(60) for _ in range(12)]
        texts[source_id] = "\n".join(lines)
        for id_offset in (1, 2):
            edited = [
                f"{line} {writer.word()}" if n % 3 else line
                for n, line in enumerate(lines)
            ]
            texts[source_id + id_offset] = "\n".join(edited)
    data_dir = write_corpus(tmp_path, documents=list(texts.items()))
    # One source is filtered out upstream, so its first copy becomes the group's representative.
    filtered_df = make_documents_df(
        spark, {n: text for n, text in texts.items() if n != 30}
    )
    trimmed_df = stored(corpus_pipeline.deduplicate_lines(spark, filtered_df, data_dir))
    assert (
        sum(
            len(row.text) < 0.7 * len(texts[row.doc_id]) for row in trimmed_df.collect()
        )
        == 5
    )
    actual = corpus_pipeline.deduplicate_documents(spark, trimmed_df, data_dir)
    assert sorted(actual.collect()) == sorted(
        trimmed_df.filter("doc_id IN (10, 20, 31)").collect()
    )


def test_drops_contaminated_document_when_only_short_lines_remain(spark, tmp_path):
    # The benchmark item is synthetic test data.
    writer = Writer(1)
    first = writer.prose(4)
    middle = writer.prose(30)
    last = writer.prose(3)
    item = f"{first}\n{middle}\n{last}"
    clean = f"{writer.prose(30)}\n{last}"
    data_dir = write_corpus(
        tmp_path, documents=[(1, middle), (2, item), (3, clean)], benchmark=[(1, item)]
    )
    trimmed_df = make_documents_df(spark, {1: middle, 2: f"{first}\n{last}", 3: clean})
    actual = corpus_pipeline.decontaminate(spark, trimmed_df, data_dir)
    assert [row.doc_id for row in actual.collect()] == [3]


@pytest.mark.usefixtures("tokenizer_path")
@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd rows", "no rows"])
def test_stages_preserve_document_schema(spark, tmp_path, texts):
    docs, data_dir = make_documents_df(spark, dict(enumerate(texts))), write_corpus(
        tmp_path
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stored(stage(spark, docs, data_dir))
    assert sorted(chunk.doc_id for chunk in docs.collect()) == list(range(len(texts)))
