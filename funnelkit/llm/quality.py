"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over 12 text statistics. Low-quality text varies far more than
prose, so the classes differ in covariance as much as in mean, which a linear model cannot capture.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import (
    GOLDEN_GAMMA,
    PackedTexts,
    find_run_starts,
    iter_slices,
    split_words,
)
from funnelkit.llm.corpus import (
    in_fold,
    sample_labelled_texts,
    build_prediction_report,
    read_corpus_table,
)
from funnelkit.session import add_package_to_worker_path

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "one_letter_words",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_word_pairs",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            n
            for n, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_FEATURE_PAIRS = list(combinations_with_replacement(range(len(STATISTICS)), 2))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text, transformed to be closer to Gaussian.

    Word count and mean word length are log-transformed. Byte and word ratios use the arcsine square
    root transform.
    """
    batches = [
        _compute_batch_statistics(PackedTexts.of(texts[chunk]))
        for chunk in iter_slices(texts)
    ]
    return np.concatenate([np.empty((0, len(STATISTICS))), *batches])


def _compute_batch_statistics(texts: PackedTexts) -> np.ndarray:
    words = split_words(texts)
    n_bytes = np.diff(texts.offsets)
    row_id_bits = len(n_bytes).bit_length()

    def count(row_ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_ids, weights, minlength=len(n_bytes))

    def count_duplicates(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(
            row_ids.astype(np.uint64) << (64 - row_id_bits) | hashes >> row_id_bits
        )
        return count(row_ids) - count(row_ids[find_run_starts(keys)])

    char_classes = texts.translated(_BYTE_TO_CLASS).data
    match_offsets = np.flatnonzero(char_classes != 0)
    match_row_ids = texts.owners(match_offsets)
    match_classes = char_classes[match_offsets]
    byte_counts = [
        count(match_row_ids[match_classes == n + 1])
        for n in range(len(_CHARACTER_CLASSES))
    ]
    pair_ends = np.flatnonzero(words.owners[1:] == words.owners[:-1]) + 1
    pair_row_ids = words.owners[pair_ends]
    left = words.hashes[pair_ends - 1]
    right = words.hashes[pair_ends]
    word_counts = [
        count(words.owners[words.lengths == 1]),
        count(words.owners[(words.lengths == 2) | (words.lengths == 3)]),
        count(pair_row_ids[left == right]),
        count_duplicates(words.owners, words.hashes),
        count_duplicates(pair_row_ids, left * GOLDEN_GAMMA + right),
    ]
    n_words = count(words.owners)
    sizes = [n_words, count(words.owners, words.lengths) / np.maximum(n_words, 1)]
    ratios = [
        *(byte_counts / np.maximum(n_bytes, 1)),
        *(word_counts / np.maximum(n_words, 1)),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. Stores the inverse Cholesky factor to score in one matrix multiply."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to an additive constant.

        This is -0.5 * (squared Mahalanobis distance + log determinant of the covariance).
        """
        squared_distances = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of good quality, plus (bad, good) densities if trained on both classes."""

    log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        log_odds = np.full(len(texts), self.log_odds)
        if self.classes:
            features, (bad, good) = compute_text_statistics(texts), self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    ridge: float = 1e-3,
    max_labelled: int = 200_000,
) -> QualityModel:
    """Fit a model on up to ``max_labelled`` documents that have a ``quality`` in ``labels``.

    Each class covariance is shrunk toward the covariance of all labelled documents with weight
    ``pooling``, and ``ridge`` is added to its diagonal. Only the moments are collected to the
    driver. If either class has no examples, every text is scored with the smoothed fraction of good
    labels, which is 0.5 when there are no labels.
    """
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())

    means_sql = ", ".join(f"avg(x[{i}])" for i in range(len(STATISTICS)))
    products_sql = ", ".join(f"avg(x[{i}] * x[{j}])" for i, j in _FEATURE_PAIRS)
    moments = (
        sample_labelled_texts(docs, labels, "quality", max_labelled)
        .select("label", extract_features("text").alias("x"))
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({means_sql})").alias("mean"),
            F.expr(f"array({products_sql})").alias("products"),
        )
    )
    return _fit_discriminant(sorted(moments.collect()), pooling, ridge)


def _fit_discriminant(moments: list[Row], pooling: float, ridge: float) -> QualityModel:
    class_counts = {row.label: row.size for row in moments}
    log_odds = float(
        np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    )
    if len(moments) < 2:
        return QualityModel(log_odds)

    def compute_covariance(mean: np.ndarray, products: np.ndarray) -> np.ndarray:
        second_moments = np.empty((len(mean), len(mean)))
        rows, columns = np.transpose(_FEATURE_PAIRS)
        second_moments[rows, columns] = second_moments[columns, rows] = products
        return second_moments - np.outer(mean, mean)

    weights = np.array([class_counts[0], class_counts[1]]) / (
        class_counts[0] + class_counts[1]
    )
    means = np.array([row.mean for row in moments])
    products = np.array([row.products for row in moments])
    regulariser = pooling * compute_covariance(weights @ means, weights @ products)
    regulariser += ridge * np.eye(len(STATISTICS))
    classes = [
        Gaussian.of(
            mean, (1 - pooling) * compute_covariance(mean, class_products) + regulariser
        )
        for mean, class_products in zip(means, products)
    ]
    return QualityModel(log_odds, tuple(classes))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is of good quality.

    Rows are scored independently, with no shuffle, and all are kept, including duplicates. Null
    text is scored as an empty string, whose statistics are all 0.
    """
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", score("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their original columns."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return build_prediction_report(score_quality(docs, model), held_out)
