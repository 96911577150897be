"""Tests for block matrix multiplication and whitening against dense NumPy references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from funnelkit.llm.row_blocks import RowBlocks
from funnelkit.llm.whitening import identity_error, whiten, build_whitening_report
from tests.llm.corpora import CONFLICTING_COLUMNS, make_df

INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [None, *[1.0] * 5],
    [np.nan] * 6,
    [0, 0, 0, 0, 0, -np.inf],
]


def generate_correlated_vectors(n_rows: int, dim: int = 6) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    return rng.normal(size=(n_rows, dim)) @ rng.normal(size=(dim, dim))


def make_embeddings_df(spark, vectors):
    rows = [list(row) if isinstance(row, np.ndarray) else row for row in vectors]
    return make_df(spark, "embeddings", enumerate(rows))


def collect_matrix(df) -> np.ndarray:
    return np.array([row.embedding for row in df.orderBy("vec_id").collect()])


def test_block_products_match_numpy_and_are_distributed_across_partitions(
    spark, monkeypatch
):
    nonempty_partition_counts = []
    original_multiply = BlockMatrix.multiply

    def multiply_spy(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
        product = original_multiply(left, right)
        nonempty_partition_counts.append(product.blocks.glom().filter(bool).count())
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    vectors = generate_correlated_vectors(200)
    centre = np.arange(6.0)
    factor = generate_correlated_vectors(6, 2)
    blocks = RowBlocks(
        make_embeddings_df(spark, vectors), "embedding", centre, block_rows=7
    )
    assert blocks.scatter() == pytest.approx((vectors - centre).T @ (vectors - centre))
    assert collect_matrix(blocks.times(factor)) == pytest.approx(
        (vectors - centre) @ factor
    )
    assert min(nonempty_partition_counts) >= min(
        spark.sparkContext.defaultParallelism, 16
    )


def test_whitens_valid_vectors_with_large_offset(spark):
    vectors = (
        np.vstack(
            [generate_correlated_vectors(90), generate_correlated_vectors(90)[:10]]
        )
        + 1e6
    )
    whitened_df, model = whiten(
        make_embeddings_df(spark, [*vectors, *INVALID_VECTORS]), 4, block_rows=16
    )
    assert whitened_df.columns == ["vec_id", "embedding", *CONFLICTING_COLUMNS]

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :1:-1
    ]
    actual = collect_matrix(whitened_df)
    assert actual == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-7
    )
    assert model.explained == pytest.approx(eigenvalues[:1:-1] / eigenvalues.sum())
    assert collect_matrix(
        model.apply(make_embeddings_df(spark, [*vectors[:3], *INVALID_VECTORS]), 2)
    ) == (pytest.approx(actual[:3]))


def test_identity_error_uses_empirical_covariance(spark):
    vectors = generate_correlated_vectors(40, 3)
    expected = np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    assert identity_error(make_embeddings_df(spark, vectors), 16) == pytest.approx(
        expected
    )


def test_keeps_equal_variance_components_and_drops_zero_variance_components(spark):
    corners = [[x, y, x + y, 7, x - y] for x in (0, 2 * 10**9) for y in (0, 2 * 10**9)]
    df = make_embeddings_df(spark, [*corners, [10**9, 10**9, 2 * 10**9, 7, 0]])
    report_df = build_whitening_report(
        df.withColumn("embedding", df.embedding.cast("array<long>"))
    )
    rows = report_df.orderBy("vec_id", "component").collect()
    assert [row[:4] for row in rows] == [
        (vec_id, component, 5, 0 if vec_id == 4 else None)
        for vec_id in range(5)
        for component in (1, 2)
    ]
    assert [row.explained for row in rows] == pytest.approx([0.5] * 10)
    assert rows[0].identity_error < 1e-12


@pytest.mark.parametrize(
    ("vectors", "kept"), [([], 0), ([None], 0), ([[0.1, 0.7]] * 3, 3)]
)
def test_zero_variance_input_has_no_components(spark, vectors, kept):
    whitened_df, model = whiten(make_embeddings_df(spark, vectors), block_rows=2)
    assert [row.embedding for row in whitened_df.collect()] == [[]] * kept
    assert (model.count, len(model.explained), identity_error(whitened_df)) == (
        kept,
        0,
        0,
    )
    assert model.apply(make_embeddings_df(spark, [])).isEmpty()


def test_empty_input_returns_empty_report(spark):
    assert build_whitening_report(make_embeddings_df(spark, [])).isEmpty()
