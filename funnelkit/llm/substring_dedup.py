"""Exact substring deduplication: remove every long byte string that is repeated in the corpus.

A suffix array over the whole corpus would not fit on one machine, and column-wise construction
needs one round per symbol of the longest string. The corpus is therefore split into short chunks,
partitioned so that equal substrings land in the same shard. Each shard then builds the
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of its own chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from funnelkit.functions.columns import min_struct
from funnelkit.llm.arrays import (
    PackedTexts,
    sliding_uint64,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from funnelkit.llm.collection_bwt import (
    PingPongFiles,
    build_bwt,
    round_files,
    iter_suffix_rows,
)
from funnelkit.llm.corpus import read_corpus_table, get_unique_texts
from funnelkit.llm.minimizers import split_into_chunks
from funnelkit.llm.runtime import require_shared_dir, stored
from funnelkit.llm.skew import SALT_MASK, join_salted_groups, salted, collect_salt_mask
from funnelkit.operators.records import union_by_name
from funnelkit.session import add_package_to_worker_path

# A *source* is a document's bytes starting at ``origin``: initially the whole text, later a chunk.
_SOURCE_KEYS = ["doc_id", "origin"]
_CHUNK_SCHEMA = "doc_id long, origin long, start long, length long, key long, digest long, recurs boolean"
_MAX_SYMBOL_WIDTH = 40

# Bind the bytes to a lambda variable so that Spark does not copy them for every span.
_EXTRACT_CHUNKS_SQL = """inline(transform(array(data), bytes -> transform(wanted, piece -> struct(
    piece.start AS start, piece.key AS key, piece.load AS load,
    substring(bytes, piece.start - origin + 1, piece.length) AS data)))[0])"""
_EXTRACT_SPANS_SQL = """inline(transform(array(data), bytes -> transform(spans, span -> struct(
    span.start AS origin, substring(bytes, span.start + 1, span.end - span.start) AS data)))[0])"""
_REMOVE_SPANS_SQL = """transform(array(data), bytes -> binary(array_join(zip_with(
    array_prepend(spans.end, 0L), array_append(spans.start, n_bytes),
    (opens, closes) -> string(substring(bytes, opens + 1, closes - opens))), '')))[0]"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    note_bytes: int | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs at another position in any document. All occurrences are removed, and they may overlap.
    Spans are maximal and sorted, have an exclusive ``end``, and may split a multi-byte character.
    Null text is treated as empty. Rows without an id are dropped, and the rest deduplicated by id.

    If ``note_bytes`` is set, the ``noted`` column holds the spans that this lower threshold would
    remove. These do not affect the text; they report repeated passages that are too short to be
    removed. Texts are never truncated, other columns are ignored, and empty input gives no rows.

    If a key's distinct chunks exceed ``shard_bytes``, they are split again with longer anchors,
    down to one substring per chunk. This bounds task memory without affecting the result.
    """
    if not 1 <= (min_bytes if note_bytes is None else note_bytes) <= min_bytes:
        raise ValueError(
            "a string has at least one byte, and a noted one is no longer than others"
        )
    texts = get_unique_texts(docs).selectExpr("doc_id", "binary(text) AS data")
    sources = texts.withColumn("origin", F.lit(0).cast("long"))
    doc_spans = _find_repeated_spans(sources, note_bytes or min_bytes, shard_bytes)
    if note_bytes:
        # Longer repeats lie within the spans found at the lower threshold, so search only those.
        reported_spans = stored(doc_spans)
        long_spans = F.filter(
            "spans", lambda span: span["end"] - span["start"] >= min_bytes
        )
        candidates = reported_spans.withColumn("spans", long_spans).filter(
            F.size("spans") > 0
        )
        sources = stored(
            texts.join(candidates, "doc_id").selectExpr("doc_id", _EXTRACT_SPANS_SQL)
        )
        removed_spans = _find_repeated_spans(sources, min_bytes, shard_bytes)
        doc_spans = reported_spans.withColumnRenamed("spans", "noted").join(
            removed_spans, "doc_id", "left"
        )
    return (
        texts.join(doc_spans, "doc_id", "left")
        .withColumn("n_bytes", F.length("data").cast("long"))
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in doc_spans.columns[1:]}
        )
        .selectExpr(
            "doc_id", "n_bytes", *doc_spans.columns[1:], f"{_REMOVE_SPANS_SQL} AS kept"
        )
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return per-document counts and an output digest.

    Fifty words are often under 400 bytes, so ``n_repeated`` also counts the bytes in repeats of
    at least 200 bytes, whether or not they are removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    span_bytes_sql = "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
    return remove_repeated_substrings(docs, note_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        f"{span_bytes_sql.format('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"{span_bytes_sql.format('noted')} AS n_repeated",
    )


def _find_repeated_spans(
    sources: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeats of ``window_size`` bytes, per document that has any."""
    shared_dir = require_shared_dir(sources.sparkSession)
    slack, span_dfs = window_size // 2, []
    while True:
        duplicate_spans, candidates = _compare_chunks(
            sources, window_size, anchor=window_size - slack
        )
        fits_in_shard = F.lit(slack == 0) | (F.col("load") <= shard_bytes)
        repeats = _find_repeats_in_shards(
            candidates.filter(fits_in_shard), window_size, shard_bytes, shared_dir
        )
        span_dfs += [duplicate_spans, stored(repeats)]
        sources = candidates.filter(~fits_in_shard).selectExpr(
            "doc_id", "start AS origin", "data"
        )
        if sources.isEmpty():
            return _merged(union_by_name(span_dfs))
        slack //= 17


def _build_chunk_index(sources: DataFrame, window_size: int, anchor: int) -> DataFrame:
    """Return each chunk's position, key and digest, without its bytes."""
    add_package_to_worker_path(sources.sparkSession)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["data"])
        ):
            texts = PackedTexts.of(sub_batch["data"])
            starts, lengths, keys, may_self_repeat = split_into_chunks(
                texts, window_size, anchor
            )
            row_indices, view = texts.owners(starts), memoryview(texts.data)
            bounds = zip(starts.tolist(), (starts + lengths).tolist())
            digests = np.array(
                [xxh3_64_intdigest(view[start:end]) for start, end in bounds], np.uint64
            )
            origins = sub_batch["origin"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].to_numpy()[row_indices],
                    "origin": origins,
                    "start": origins + starts - texts.offsets[row_indices],
                    "length": lengths,
                    "key": keys,
                    "digest": digests.view(np.int64),
                    "recurs": may_self_repeat,
                }
            )

    return sources.mapInArrow(index_batches, _CHUNK_SCHEMA)


def _compare_chunks(
    sources: DataFrame, window_size: int, anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate chunks and the candidate chunks for suffix sorting.

    Candidates are distinct chunks that share a key or may contain an internal repeat. Each is
    returned once, with its ``data`` and its key's total size in bytes as ``load``.
    """
    chunks = stored(
        salted(_build_chunk_index(sources, window_size, anchor), "doc_id", "start")
    )
    may_repeat = F.expr("count(*) > 1 OR bool_or(recurs) AS may_repeat")
    keys = (
        chunks.groupBy("key").agg(may_repeat, collect_salt_mask()).filter("may_repeat")
    )
    matched = stored(
        salted(
            join_salted_groups(chunks, keys["key", SALT_MASK], ["key"]),
            "doc_id",
            "start",
        )
    )

    dedup_keys = ["key", "digest"]
    deduped = stored(
        matched.groupBy(*dedup_keys, "length", "recurs").agg(
            min_struct(*_SOURCE_KEYS, "start").alias("first"),
            F.count("*").alias("copies"),
            collect_salt_mask(),
        )
    )
    duplicates = join_salted_groups(
        matched, deduped.filter("copies > 1").select(*dedup_keys, SALT_MASK), dedup_keys
    )

    variants = salted(
        deduped.select(*dedup_keys, "length", "recurs", "first.*"), "digest"
    )
    key_stats = variants.groupBy("key").agg(
        may_repeat, F.sum("length").alias("load"), collect_salt_mask()
    )
    candidates = (
        join_salted_groups(variants, key_stats.filter("may_repeat"), ["key"])
        .groupBy(_SOURCE_KEYS)
        .agg(F.collect_list(F.struct("start", "length", "key", "load")).alias("wanted"))
    )
    return (
        duplicates.selectExpr("doc_id", "start", "start + length AS end"),
        stored(
            sources.join(candidates, _SOURCE_KEYS).selectExpr(
                "doc_id", _EXTRACT_CHUNKS_SQL
            )
        ),
    )


def _find_repeats_in_shards(
    chunks: DataFrame, window_size: int, shard_bytes: int, temp_dir: str
) -> DataFrame:
    """Return the spans covered by repeated windows, writing temporary BWT files under ``temp_dir``."""
    n_shards = 1 + chunks.count() * window_size // shard_bytes

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = PackedTexts.of(shard["data"].combine_chunks())
        with round_files(temp_dir) as files:
            positions = find_repeated_windows(texts, window_size, files)
        row_indices = texts.owners(positions)
        run_starts = find_run_starts(
            positions - np.arange(len(positions)) + row_indices
        )
        n_windows = np.diff(run_starts, append=len(positions))
        row_indices = row_indices[run_starts]
        starts = (
            shard["start"].to_numpy()[row_indices]
            + positions[run_starts]
            - texts.offsets[row_indices]
        )
        doc_ids = shard["doc_id"].to_numpy()[row_indices]
        ends = starts + n_windows + window_size - 1
        return pa.table({"doc_id": doc_ids, "start": starts, "end": ends})

    return (
        chunks.select(
            "doc_id",
            "start",
            "data",
            F.pmod(F.xxhash64("key"), n_shards).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(search_shard, "doc_id long, start long, end long")
    )


def find_repeated_windows(
    texts: PackedTexts, window_size: int, files: PingPongFiles
) -> np.ndarray:
    """Return the sorted positions of suffixes that share a ``window_size``-byte prefix with another.

    Each symbol spans several bytes, and each text is added once per possible byte offset of its
    first symbol. Every position still starts a suffix, but the number of rounds is divided by the
    symbol width. Every text must be at least ``window_size`` bytes long.
    """
    width = max(
        size for size in range(1, _MAX_SYMBOL_WIDTH + 1) if window_size % size == 0
    )
    n_alignments = np.minimum(np.diff(texts.offsets) - window_size + 1, width)
    starts = concat_ranges(texts.offsets[:-1], n_alignments)
    lengths = (np.repeat(texts.offsets[1:], n_alignments) - starts) // width
    ends = (starts + width * lengths)[np.argsort(-lengths)]
    column_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1].tolist()
    positions = [
        ends[:size] - width * depth for depth, size in enumerate(column_sizes, 1)
    ]

    symbols = _symbols(texts.data, width)
    bwt, lcp = build_bwt([symbols[column] for column in positions], files)
    matches_previous = np.append(lcp >= window_size // width, False)
    is_repeated = matches_previous[:-1] | matches_previous[1:]
    repeats = [
        column[is_repeated[rows]]
        for column, rows in zip(positions, iter_suffix_rows(bwt, column_sizes))
    ]
    return np.sort(np.concatenate(repeats))


def _symbols(data: np.ndarray, width: int) -> np.ndarray:
    """Return the 1-based lexicographic dense rank of the ``width`` bytes at each position."""
    prefix_length = min(width, 8)
    sort_keys = sliding_uint64(data).byteswap() >> (64 - 8 * prefix_length)
    while True:
        ranks = np.unique(sort_keys, return_inverse=True)[1] + 1
        if prefix_length == width:
            return ranks.astype(np.uint32)
        step = min(prefix_length, width - prefix_length)
        sort_keys = ranks << 32 | np.pad(ranks[step:], (0, step))
        prefix_length = prefix_length + step


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.coalesce(F.col("start") > previous_max_end, F.lit(True)), F.col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
