"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so bin packing is planned on a histogram of chunk
lengths, whose size depends only on the sequence length. A single plan covers the whole corpus, and
the executors then assign chunks to its slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal, integer_divide, zero_if_null
from funnelkit.llm.arrays import (
    PackedTexts,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)
from funnelkit.llm.corpus import read_corpus_table, get_unique_texts
from funnelkit.llm.runtime import return_freed_memory, stored
from funnelkit.llm.skew import with_preceding_aggregate
from funnelkit.llm.tokenizing import get_tokenizer_path, worker_encoder
from funnelkit.session import add_package_to_worker_path

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 token ids). Every chunk after the first is full.
    Null or empty text yields one chunk containing only ``eos_id``. Null document ids are dropped and
    duplicate ids count once.
    """
    add_package_to_worker_path(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunk_batches(batches, tokenizer_broadcast.value, capacity, eos_id)

    return get_unique_texts(docs).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        return_freed_memory()
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = worker_encoder(tokenizer_json).encode(
                batch["text"][row_slice]
            )
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _build_chunk_batch(
                batch["doc_id"][row_slice], ids_with_eos, np.diff(offsets) + 1, capacity
            )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    chunk_indices = concat_ranges(0, n_chunks)
    ends = (
        np.repeat(doc_lengths - (n_chunks - 1) * capacity, n_chunks)
        + chunk_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids.to_numpy(), n_chunks),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": PackedTexts(
                ids.astype("<u4").view(np.uint8), 4 * counts_to_offsets(lengths)
            ).to_arrow(),
        }
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of item lengths, yielding each bin pattern and the number of bins using it.

    Each bin is filled greedily with the longest items that fit. If space remains and the bin has
    multiple items, the smallest is replaced by the best-fitting pair of unpacked items, provided
    that leaves less unused space. The pattern is then repeated while enough items remain.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
            smallest = int(candidate_lengths[-1])
            pattern[smallest] = min(int(remaining[smallest]), free_space // smallest)
            remaining[smallest] -= pattern[smallest]
            free_space -= smallest * pattern[smallest]
        if free_space and pattern.total() > 1:
            pair = _find_best_fit_pair(remaining, free_space + smallest)
            if sum(pair) > smallest:
                pattern = pattern - Counter([smallest]) + Counter(pair)
                np.add.at(remaining, [smallest, *pair], [1, -1, -1])
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats + 1


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the two remaining items that best fill ``free_space``, or ``()``."""
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    partner_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    candidates = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not candidates.size:
        return ()
    best_index = candidates[
        np.argmax(lengths[candidates] + lengths[partner_indices[candidates]])
    ]
    return int(lengths[partner_indices[best_index]]), int(lengths[best_index])


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that are unique on ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The result is
    independent of input partitioning. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    keys = ["doc_id", "piece", "length"]
    chunks = stored(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    # Rank the n chunks of each length in about sqrt(n) blocks of sqrt(n) chunks.
    block_counts = [
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    ranked = with_preceding_aggregate(
        chunks.select(*keys, F.struct("*").alias("row")),
        "rank",
        F.sum,
        F.lit(1),
        keys=["length"],
        block=F.pmod(
            F.xxhash64(*keys),
            typed_literal(block_counts, "array<long>")[F.col("length")],
        ),
        order=keys,
    ).withColumn("rank", zero_if_null("rank"))
    slots = chunks.sparkSession.createDataFrame(_slots(histogram, capacity))
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), join_condition).select(
        "row.*",
        (F.col("first_sequence") + integer_divide(rank_in_slot, F.col("copies"))).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length")
        ).alias("offset"),
    )


def _slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the range of chunk ranks assigned to each length in each bin pattern.

    Each pattern at least halves the remaining count of some length, so there are at most
    ``64 * capacity`` patterns regardless of corpus size.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * n_bins
            slot = (
                length,
                first_rank,
                assigned_counts[length],
                count,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, slot)))
            offset += length * count
        sequence_id += n_bins
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, x'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each chunk's position in 1,024-token sequences, with a CRC-32 in place of its token ids."""
    chunks = tokenize_and_chunk(docs, tokenizer_path or get_tokenizer_path())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the layout that packs all documents into training sequences using best-two-fit."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
