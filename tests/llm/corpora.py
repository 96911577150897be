"""Helpers for building small corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ber ca do el fi gu hé in jo ka lü mo ne or pa qui ro sa tu ve wi xo ya zu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\U0001f600 é\u0301 \u0130",
    "\x00\r\n\r\n",
    "one two three",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rank place size count score spans label removed data key length _salt a.b".split()

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}


class Writer(random.Random):
    """Seeded generator of reproducible synthetic text."""

    def word(self) -> str:
        return "".join(self.choices(SYLLABLES, k=self.randint(1, 4)))

    def prose(self, num_words: int) -> str:
        suffixes = self.choices(["", ",", "."], [12, 1, 1], k=num_words)
        return " ".join(self.word() + suffix for suffix in suffixes).capitalize()

    def reworded(self, text: str, num_replacements: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_replacements):
            words[index] = self.word()
        return " ".join(words)


def make_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    schema = pa.schema(_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(make_table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with extra rows that must not affect results.

    One extra row has a null ID and two duplicate an existing ID.
    """
    rows = list(texts.items())
    extra_rows = [(None, rows[0][1]), rows[0], (rows[0][0], None)] if rows else []
    return make_df(spark, "documents", rows + extra_rows)


def assign_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign non-contiguous IDs that start negative and extend beyond the 32-bit range."""
    return {(index - 2) * 3_000_000_019: text for index, text in enumerate(texts)}


def write_corpus(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write every corpus table and return the directory. Tables without given rows are empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_table(name, rows.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
