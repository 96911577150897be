"""Corpus table access and the document id and label handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.joins import broadcast_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, such as documents, labels or conversations."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Among duplicates, the
    row whose text sorts last is kept. The duplicate check reads only the id column, so full rows
    are not shuffled when the ids are already unique.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
    rows = valid_docs.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def get_unique_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and non-null ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def get_previous_texts(texts: DataFrame, previous_docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` from ``previous_docs``, with a ``changed`` flag.

    The flag marks texts that differ in ``texts``, which must have one row per id. Ids present in
    only one of the tables are dropped.
    """
    text_hash = F.xxhash64("text")
    current_hashes = broadcast_if_small(
        texts.select("doc_id", text_hash.alias("digest"))
    )
    changed = (text_hash != F.col("digest")).alias("changed")
    return (
        get_unique_texts(previous_docs)
        .join(current_hashes, "doc_id")
        .select("doc_id", "text", changed)
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and a binary ``label`` for at most ``max_rows`` ids, sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")


def build_prediction_report(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    """Build a classifier report: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (0 or 1)."""
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
