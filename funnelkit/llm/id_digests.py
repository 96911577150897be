"""Compute a SHA-256 digest of each group's ids, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from funnelkit.llm.runtime import stored
from funnelkit.operators.hot_keys import CHUNK, HotKeys

EMPTY_DIGEST = hashlib.sha256().hexdigest()


def digest_ids(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return ``keys`` and a hex ``digest`` of each group's ascending, comma-separated decimal ids.

    Hot keys are split into id ranges, which are sorted and serialized in parallel. SHA-256 is
    sequential, so a single task then streams over those chunks, holding one batch at a time.
    ``df`` is sampled first, so it should be materialized.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_list(id_column)).cast("array<string>"), ","
    )
    digest = F.sha2("listed", 256).alias("digest")
    if not (hot_keys := HotKeys(df, keys, [id_column])):
        return df.groupBy(*keys).agg(ids_csv.alias("listed")).select(*keys, digest)

    chunked = hot_keys.with_chunks(df, [id_column])
    chunks = stored(chunked.groupBy(*keys, CHUNK).agg(ids_csv.alias("listed")))
    unchunked_digests = chunks.where(F.isnull(CHUNK)).select(*keys, digest)
    schema = to_arrow_schema(unchunked_digests.schema)

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, group_rows in groupby(
            sorted_rows, lambda row: {key: row[key] for key in keys}
        ):
            hasher = hashlib.sha256(next(group_rows)["listed"].encode())
            for row in group_rows:
                hasher.update(f",{row['listed']}".encode())
            yield pa.RecordBatch.from_pylist(
                [{**group_key, "digest": hasher.hexdigest()}], schema
            )

    hot_chunks = (
        chunks.where(F.isnotnull(CHUNK))
        .repartition(*keys)
        .sortWithinPartitions(*keys, CHUNK)
    )
    return unchunked_digests.union(
        hot_chunks.mapInArrow(hash_chunks, unchunked_digests.schema)
    )
