"""Toxicity scoring for documents, applied after text deobfuscation.

A few words can make a document toxic regardless of its length, so the score is a noisy-OR: each
*marker* (a word or word prefix) has an independent probability of making the document toxic.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import PackedTexts
from funnelkit.llm.corpus import (
    in_fold,
    sample_labelled_texts,
    build_prediction_report,
    read_corpus_table,
)
from funnelkit.llm.deobfuscation import CharacterModel, fit_character_model
from funnelkit.llm.runtime import stored
from funnelkit.session import add_package_to_worker_path

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_LENGTHS = range(4, 9)
# Rarer words are too likely to appear in toxic examples by chance.
_MIN_TOXIC_EXAMPLES = 4
_EM_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(toxic) = 1 - exp(-(base + sum of matched marker weights))``."""

    characters: CharacterModel
    markers: tuple[str, ...]
    weights: np.ndarray
    base: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, markers, counts = _count_markers(
            _deobfuscate_words(self.characters, texts), self.markers
        )
        evidence = np.bincount(
            rows, counts * self.weights[markers], minlength=len(texts)
        )
        return -np.expm1(-self.base - evidence)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, penalty: float = 0.2
) -> ToxicityModel:
    """Fit the character model on all texts and the markers on up to ``max_labelled`` labelled ones.

    Labels come from the ``toxic`` column. Spark counts words and stems per class and selects those
    more frequent in toxic examples as candidates. Their weights maximise the likelihood with an L1
    ``penalty``, which suppresses markers that only co-occur with stronger ones. Duplicate texts
    count as one example. If there are no toxic examples, every score is below 0.5.
    """
    char_model = fit_character_model(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

    @F.arrow_udf("string")
    def deobfuscate_words_udf(texts: pa.Array) -> pa.Array:
        return _deobfuscate_words(broadcast_model.value, texts)

    examples = stored(
        sample_labelled_texts(docs, labels, "toxic", max_labelled)
        .select("label", deobfuscate_words_udf("text").alias("words"))
        .distinct()
        .withColumn("example", F.monotonically_increasing_id())
    )
    markers = _select_candidate_markers(examples)
    toxic_counts, totals = _collect_marker_counts(examples, markers)
    weights = _fit_noisy_or_weights(toxic_counts, totals, penalty)
    selected = np.flatnonzero(weights[:-1] > 1e-3)
    # Floor the base rate: even with a perfect fit, unseen text may be toxic without any marker.
    base = max(weights[-1], 1 / (totals[-1] + 2))
    return ToxicityModel(
        char_model, tuple(markers[i] for i in selected), weights[selected], base
    )


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add ``restored``: lowercased text with leetspeak, spacing and repeated letters normalised."""
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

    @F.arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.restore(texts)

    return docs.withColumn("restored", deobfuscate_udf("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    Rows are scored independently and duplicates are kept. Null or empty text scores the same as
    text without markers. Every marker occurrence counts, regardless of text length. Other columns
    pass through, and empty input produces empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn("score", score_udf("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return build_prediction_report(score_toxicity(docs, model), held_out)


def _deobfuscate_words(char_model: CharacterModel, texts: pa.Array) -> pa.Array:
    return (
        PackedTexts.of(char_model.restore(texts))
        .translated(_PUNCTUATION_TO_SPACES)
        .to_arrow(pa.string())
    )


def _count_markers(words: pa.Array, markers: Sequence[str]) -> np.ndarray:
    """Return a 3 x N array of text indices, marker indices and occurrence counts."""
    automaton = ahocorasick.Automaton()
    for index, marker in enumerate(markers):
        automaton.add_word(marker, index)
    automaton.make_automaton()
    matches = [
        (row, marker, count)
        for row, text in enumerate(words if markers else ())
        for marker, count in Counter(
            i for _, i in automaton.iter(f" {text.as_py()} ")
        ).items()
    ]
    return np.array(matches, np.int64).reshape(-1, 3).T


def _select_candidate_markers(examples: DataFrame) -> list[str]:
    """Return the words and stems that are clearly more frequent in toxic than in clean examples."""
    stems = ", ".join(f"left(word, {length + 1})" for length in _STEM_LENGTHS)
    candidates = (
        examples.selectExpr(
            "label", "explode(array_distinct(split(words, ' '))) AS word"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.expr("sum(1 - label) AS clean"))
        .withColumn("word", F.expr("concat(' ', word, ' ')"))
        .withColumn("marker", F.expr(f"explode(array_distinct(array(word, {stems})))"))
        .groupBy("marker")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= F.col("clean") + _MIN_TOXIC_EXAMPLES)
    )
    return sorted(row.marker for row in candidates.collect())


def _collect_marker_counts(
    examples: DataFrame, markers: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Collect marker counts per toxic example and marker totals across all examples.

    An extra final marker occurs once in every example and acts as the bias term (base rate).
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bias = np.broadcast_arrays(np.arange(len(batch)), len(markers), 1)
            rows, marker_ids, counts = np.hstack(
                [_count_markers(batch["words"], markers), bias]
            )
            columns = {name: batch[name].take(rows) for name in ("example", "label")}
            yield pa.record_batch({**columns, "marker": marker_ids, "uses": counts})

    counts = (
        examples.mapInArrow(
            count_batches, "example long, label int, marker long, uses long"
        )
        .groupBy(F.expr("if(label = 1, example, null) AS example"), "marker")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    totals = np.bincount(
        counts["marker"].to_numpy(), counts["uses"].to_numpy(), len(markers) + 1
    )
    return counts.drop_null(), totals


def _fit_noisy_or_weights(
    toxic_counts: pa.Table, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by expectation maximisation, soft-assigning each toxic example to its markers."""
    rows = np.unique(toxic_counts["example"].to_numpy(), return_inverse=True)[1]
    markers = toxic_counts["marker"].to_numpy()
    counts = toxic_counts["uses"].to_numpy()
    weights = np.full(len(totals), 0.01)
    for _ in range(_EM_ITERATIONS):
        probs = -np.expm1(-np.bincount(rows, counts * weights[markers]))
        weights *= np.bincount(markers, counts / probs[rows], len(totals)) / (
            totals + penalty
        )
    return weights
