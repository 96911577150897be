"""Test the quality classifier's features, posteriors (against NumPy) and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm import quality
from funnelkit.llm.corpus import sample_labelled_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, make_df, write_corpus


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    """Return clean prose labelled 1 and corrupted copies labelled 0."""
    writer = Writer(0)
    prose = [writer.prose(writer.randint(40, 300)) for _ in range(150)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:12] * 60,
    ]
    return [(text, 1) for text in prose] + [
        (corruptions[n % 3](prose[n]), 0) for n in range(60)
    ]


def test_statistics_count_bytes_and_words():
    null_stats, text_stats = quality.compute_text_statistics(
        pa.array([None, "Go go go go 1,\n#"])
    )
    assert not null_stats.any()
    assert np.expm1(text_stats[:2]) == pytest.approx([6, 11 / 6])
    assert 16 * np.sin(text_stats[2:7]) ** 2 == pytest.approx([1] * 5)
    assert 6 * np.sin(text_stats[7:]) ** 2 == pytest.approx([1, 5, 2, 2, 1])


def test_scores_match_posterior_of_two_regularized_gaussians(spark, examples):
    texts, targets = map(np.array, zip(*examples))
    docs = make_df(spark, "documents", enumerate(texts))
    labels = make_df(
        spark, "labels", [*enumerate(targets), (0, 1), (None, 0), (1, None), (999, 0)]
    )
    model = quality.fit_quality_model(docs, labels, pooling=0.5, ridge=0.5)
    features = quality.compute_text_statistics(pa.array(texts))
    densities = []
    for samples in (features[targets == 0], features[targets == 1]):
        covariance = (
            np.cov(samples.T, bias=True) + np.cov(features.T, bias=True) + np.eye(12)
        ) / 2
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    actual = quality.score_quality(docs, model).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(densities[1] / sum(densities))
    assert 0 < sample_labelled_texts(docs, labels, "quality", max_rows=20).count() <= 20


def test_ignores_held_out_labels_and_scores_edge_case_texts(
    spark, tmp_path_factory, examples
):
    rows = list(
        enumerate(
            [*(text for text, _ in examples), *EDGE_CASE_TEXTS, "word " * 500_000]
        )
    )

    def compute_scores(flip_held_out: bool) -> list:
        is_flipped = [
            flip_held_out and zlib.crc32(str(n).encode()) % 3 == 1 for n, _ in rows
        ]
        labels = [(n, label ^ is_flipped[n]) for n, (_, label) in enumerate(examples)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return sorted(quality.quality_scores(spark, data_dir).collect())

    actual = compute_scores(flip_held_out=False)
    assert actual == compute_scores(flip_held_out=True)
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [row.predicted for row in actual[: len(examples)]] == [
        label for _, label in examples
    ]


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    df = (
        quality.quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert np.mean([row.predicted == row.quality for row in df.collect()]) >= 0.99


def test_filter_keeps_all_rows_unchanged_without_labels(spark):
    docs = make_df(spark, "documents", [(None, None), (1, "a"), (1, "a")])
    model = quality.fit_quality_model(docs.limit(0), make_df(spark, "labels", []))
    filtered_df = quality.filter_by_quality(docs, model)
    assert sorted(filtered_df.collect(), key=str) == sorted(docs.collect(), key=str)
