"""PCA whitening: rotate and scale embeddings so that their covariance is the identity.

Raw embeddings are anisotropic, so their cosine similarities are hard to tell apart. After
whitening, every retained component has equal weight (Su et al., 2021).

A vector is *valid* if it has the table's most common length (the longer on a tie) and only finite
entries. Other rows, including null vectors, are excluded from the fit and the output. Rows are not
deduplicated, ids are ignored, and all other columns pass through regardless of their names.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal
from funnelkit.llm.row_blocks import RowBlocks
from funnelkit.llm.runtime import stored

VECTOR_COLUMN = "embedding"
BLOCK_ROWS = 512


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, applied as ``(vector - mean) @ matrix``.

    The columns of ``matrix`` are the covariance's unit eigenvectors, each divided by the square
    root of its eigenvalue. ``variances`` holds the eigenvalues in descending order. Components with
    equal variance have an arbitrary orientation that is the same for all rows.
    """

    count: int
    mean: np.ndarray
    matrix: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Whiten new rows, such as queries, dropping vectors whose length differs from the fit."""
        valid_df = df.filter(_is_finite() & (F.size(VECTOR_COLUMN) == len(self.mean)))
        if valid_df.isEmpty():
            return _with_empty_embedding(valid_df)
        return _project_vectors(
            valid_df,
            RowBlocks(valid_df, VECTOR_COLUMN, self.mean, block_rows),
            self.matrix,
        )


class _Moments(NamedTuple):
    count: int
    mean: np.ndarray
    covariance: np.ndarray
    blocks: RowBlocks | None


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep the rows whose vector is finite and has the most common length."""
    finite_df = df.filter(_is_finite())
    length_counts = finite_df.groupBy(F.size(VECTOR_COLUMN).alias("length")).count()
    modal_length = length_counts.agg(
        F.max(F.struct("count", "length"))["length"]
    ).first()[0]
    return finite_df.filter(F.size(VECTOR_COLUMN) == (modal_length or 0))


def whiten(
    df: DataFrame, n_components: int | None = None, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, Whitening]:
    """Return the valid rows with ``embedding`` whitened, and the transform fitted on all of them.

    At most ``n_components`` components are kept. Zero-variance components are dropped, so a single
    row or identical rows yield empty vectors. Uses the population covariance. Rows are centred
    before multiplication, so a large common offset causes no loss of precision.
    """
    valid_df = filter_valid_vectors(df)
    count, mean, covariance, blocks = _compute_moments(valid_df, block_rows)
    variances, eigenvectors = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    epsilon = np.finfo(float).eps
    tolerance = len(mean) * (
        epsilon * variances.max(initial=0) + epsilon**2 * (mean @ mean)
    )
    selected = np.flatnonzero(variances > tolerance)[:n_components]
    matrix = eigenvectors[:, selected] / np.sqrt(variances[selected])
    if len(selected):
        # Eigenvector signs are arbitrary; normalise them so that runs are comparable.
        matrix *= np.sign(
            matrix[np.abs(matrix).argmax(axis=0), np.arange(len(selected))]
        )
    model = Whitening(
        count, mean, matrix, variances[selected], float(np.trace(covariance))
    )
    return _project_vectors(valid_df, blocks, matrix), model


def identity_error(whitened: DataFrame, block_rows: int = BLOCK_ROWS) -> float:
    """Return the maximum absolute entry of the covariance minus the identity, or 0 if empty."""
    covariance = _compute_moments(whitened, block_rows).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def build_whitening_report(df: DataFrame, n_components: int = 32) -> DataFrame:
    """Return one row per valid vector and ``component``, for integer (e.g. quantised) embeddings.

    Each row has the ``whitened`` value, the vector count ``n``, the component's ``explained``
    variance ratio, the measured :func:`identity_error`, and the vector's ``deviation``: its squared
    distance from the mean times ``n`` squared. The deviation is exact, or null on 64-bit overflow.
    """
    valid_df = filter_valid_vectors(df.select("vec_id", VECTOR_COLUMN))
    count, sums = _aggregate_by_dimension(valid_df, F.try_sum("entry"))
    n = F.lit(count).cast("long")
    scaled_diffs = F.zip_with(
        VECTOR_COLUMN,
        typed_literal(sums, "array<long>"),
        lambda entry, total: F.try_subtract(
            F.try_multiply(entry.cast("long"), n), total
        ),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened, model = whiten(valid_df.withColumn("deviation", deviation), n_components)
    whitened = stored(whitened)
    return whitened.select(
        "*", F.posexplode(VECTOR_COLUMN).alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        typed_literal(model.explained.tolist(), "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _is_finite() -> Column:
    """Check that all entries are finite. Spark sorts NaN above infinity, so min and max suffice."""
    entries = F.col(VECTOR_COLUMN).cast("array<double>")
    has_no_null = F.size(F.array_compact(entries)) == F.size(entries)
    return (
        has_no_null & (F.array_min(entries) > -np.inf) & (F.array_max(entries) < np.inf)
    )


def _aggregate_by_dimension(df: DataFrame, agg_expr: Column) -> tuple[int, list]:
    """Return the vector count and an aggregate of ``entry`` for each dimension."""
    entries = df.select(F.posexplode(VECTOR_COLUMN).alias("dimension", "entry"))
    stats = sorted(entries.groupBy("dimension").agg(F.count("*"), agg_expr).collect())
    return stats[0][1] if stats else 0, [value for _, _, value in stats]


def _compute_moments(valid_df: DataFrame, block_rows: int) -> _Moments:
    count, means = _aggregate_by_dimension(
        valid_df, F.avg(F.col("entry").cast("double"))
    )
    if not count:
        return _Moments(0, np.zeros(0), np.zeros((0, 0)), None)
    blocks = RowBlocks(valid_df, VECTOR_COLUMN, np.array(means), block_rows)
    return _Moments(count, np.array(means), blocks.scatter() / count, blocks)


def _project_vectors(
    valid_df: DataFrame, blocks: RowBlocks | None, matrix: np.ndarray
) -> DataFrame:
    return blocks.times(matrix) if matrix.size else _with_empty_embedding(valid_df)


def _with_empty_embedding(df: DataFrame) -> DataFrame:
    return df.withColumn(VECTOR_COLUMN, F.array().cast("array<double>"))
