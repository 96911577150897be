"""Compressed word shingle sets that preserve set sizes and intersection sizes.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one
*atom* weighted by their count. Shingles unique to one document are only counted. A document with
no shared text therefore reduces to its set size, and a near-duplicate to a few atoms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    PackedTexts,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
    split_words,
)
from funnelkit.session import add_package_to_worker_path

_ASCII_LOWER = bytes(range(256)).lower()
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS = 256
# A shingle above this document frequency within a slice is *hot*, flagged by its key's lowest bit.
_MAX_DOC_FREQUENCY = 8


def build_shingle_sets(docs: DataFrame, shingle_size: int = 5) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and its sorted, weighted ``atoms``.

    Shingles are identified by 63-bit hashes, which are packed many per row and shuffled to buckets
    for comparison. For a hot shingle, each slice sends one document to the shingle's bucket and
    partitions the rest by document id. Each hot shingle remains a separate atom, so no task has to
    collect all of its documents.
    """
    add_package_to_worker_path(docs.sparkSession)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, n_bytes // _TEXT_BYTES_PER_BUCKET)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * SLICE_BYTES):
                doc_indices, hashes = hash_shingles(
                    PackedTexts.of(batch["text"][row_slice]), shingle_size
                )
                yield from _partition_into_buckets(
                    batch["doc_id"][row_slice].to_numpy(),
                    doc_indices,
                    hashes,
                    n_buckets,
                )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_atom = F.isnotnull("atom")
    atoms = F.collect_list(F.when(is_atom, F.struct("atom", "weight")))
    # Sort so that a retried task produces the same slices regardless of input row order.
    return (
        docs.sortWithinPartitions("doc_id")
        .mapInArrow(
            bucket_shingles,
            "bucket int, are_sizes boolean, doc_ids binary, values binary",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_atoms, "doc_id long, atom long, weight long")
        .groupBy("doc_id", "atom")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.max(F.when(~is_atom, F.col("weight"))).alias("size"),
            F.sort_array(atoms).alias("atoms"),
        )
    )


def hash_shingles(
    texts: PackedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index and hash. A text with too few words is one shingle."""
    words = split_words(texts.translated(_ASCII_LOWER))
    word_counts = np.bincount(words.owners, minlength=len(texts.offsets) - 1)
    offsets = counts_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes
    rolling_hashes = padded_hashes[: len(padded_hashes) - shingle_size + 1].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
    n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    doc_indices = np.repeat(np.arange(len(word_counts)), n_shingles)
    return doc_indices, mix64(rolling_hashes[concat_ranges(offsets[:-1], n_shingles)])


def _partition_into_buckets(
    doc_ids: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket blocks of a slice's distinct (document, key) pairs, then of its set sizes."""
    unique_hashes, hash_indices = np.unique(hashes >> 1, return_inverse=True)
    pairs = np.sort(hash_indices << 32 | doc_indices)
    pairs = pairs[find_run_starts(pairs)]
    hash_indices = pairs >> 32
    doc_indices = pairs & 0xFFFFFFFF
    is_hot = (np.bincount(hash_indices) > _MAX_DOC_FREQUENCY)[hash_indices]
    use_doc_bucket = is_hot.copy()
    use_doc_bucket[find_run_starts(hash_indices)] = False

    shingles = unique_hashes[hash_indices]
    doc_buckets = (mix64(doc_ids) % n_buckets).astype(np.int64)
    buckets = np.where(
        use_doc_bucket,
        doc_buckets[doc_indices],
        (shingles % n_buckets).astype(np.int64),
    )
    yield _blocks(
        buckets, doc_ids, doc_indices, shingles << 1 | is_hot, are_sizes=False
    )
    sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    yield _blocks(doc_buckets, doc_ids, np.arange(len(doc_ids)), sizes, are_sizes=True)


def _blocks(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    doc_indices: np.ndarray,
    values: np.ndarray,
    are_sizes: bool,
) -> pa.RecordBatch:
    # Sort by document within each bucket so that the ids compress well.
    order = np.argsort(buckets << 32 | doc_indices)
    buckets = buckets[order]
    starts = find_run_starts(buckets)
    offsets = 8 * np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "are_sizes": np.full(len(starts), are_sizes),
            "doc_ids": PackedTexts(
                doc_ids[doc_indices[order]].view(np.uint8), offsets
            ).to_arrow(),
            "values": PackedTexts(values[order].view(np.uint8), offsets).to_arrow(),
        }
    )


def _aggregate_bucket_atoms(blocks: pa.Table) -> pa.Table:
    """Compute partial atom weights for one bucket. Set sizes pass through with a null atom."""

    def unpack_blocks(are_sizes: bool) -> list[np.ndarray]:
        selected_blocks = blocks.filter(pc.equal(blocks["are_sizes"], are_sizes))
        columns = (
            selected_blocks[name].combine_chunks() for name in ("doc_ids", "values")
        )
        return [PackedTexts.of(column).data.view(np.int64) for column in columns]

    doc_ids, keys = unpack_blocks(are_sizes=False)
    order = np.argsort(keys)
    doc_ids, keys = doc_ids[order], keys[order]
    starts = find_run_starts(keys >> 1)
    doc_counts = np.diff(starts, append=len(keys))
    last_keys = keys[starts + doc_counts - 1]
    is_hot = last_keys & 1 == 1
    doc_set_hashes = np.add.reduceat(
        mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA), starts
    ).view(np.int64)
    atoms = np.repeat(np.where(is_hot, last_keys, doc_set_hashes), doc_counts)
    is_shared = np.repeat(is_hot | (doc_counts > 1), doc_counts)
    weights = (
        pa.table({"doc_id": doc_ids[is_shared], "atom": atoms[is_shared]})
        .group_by(["doc_id", "atom"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    size_doc_ids, sizes = unpack_blocks(are_sizes=True)
    return pa.table(
        {
            "doc_id": pa.chunked_array([*weights["doc_id"].chunks, size_doc_ids]),
            "atom": pa.chunked_array(
                [*weights["atom"].chunks, pa.nulls(len(sizes), pa.int64())]
            ),
            "weight": pa.chunked_array([*weights["count_all"].chunks, sizes]),
        }
    )
