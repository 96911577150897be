"""Detect benchmark contamination in documents using approximate substring matching."""

from __future__ import annotations

import pickle
import string
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import (
    SLICE_BYTES,
    PackedTexts,
    keep_last_utf8_bytes,
    select_bytes,
    iter_slices,
)
from funnelkit.llm.cgk import MIN_ITEM_LENGTH, STRIDES, EditIndex
from funnelkit.llm.corpus import (
    get_previous_texts,
    deduplicate_by_id,
    read_corpus_table,
    get_unique_texts,
)
from funnelkit.llm.runtime import require_shared_dir, resolve_filesystem, stored
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import union_by_name
from funnelkit.session import add_package_to_worker_path

_SEPARATORS = string.punctuation.encode() + bytes(range(0x20))
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_SEGMENT_CHARS = 5


def normalise_texts(texts: pa.Array) -> PackedTexts:
    """Lowercase texts and collapse each run of ASCII whitespace and punctuation to one space."""
    translated = PackedTexts.of(pc.utf8_lower(texts)).translated(_TO_SPACES)
    keep_mask = np.ones(len(translated.data) + 1, bool)
    keep_mask[1:-1] = (translated.data[1:] != 0x20) | (translated.data[:-1] != 0x20)
    keep_mask[translated.offsets] = True
    return select_bytes(translated, keep_mask[:-1])


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers, 1999)."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        match_mask = char_masks[character]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


class ContaminationDetector:
    """Finds candidate matches by hashing and verifies them by exact edit distance.

    ``parts`` gives a ``(part, n_parts)`` pair per item, selecting which of its equal parts to
    index. By default the whole item is indexed, and verification always uses the whole item. Items
    shorter than a hash window are split into one more segment than their allowed edits, so every
    match contains at least one exact segment and becomes a candidate.
    """

    def __init__(
        self,
        items: pa.Array,
        edit_rate: float,
        recall: float,
        parts: Sequence[tuple[int, int]] | None = None,
    ) -> None:
        trimmed = pc.ascii_trim(normalise_texts(items).to_arrow(pa.string()), " ")
        self._items = trimmed.to_pylist()
        self._edits = [int(edit_rate * len(item)) for item in self._items]
        if parts:
            trimmed = pa.array(
                [
                    _get_overlapping_part(item, *part)
                    for item, part in zip(self._items, parts)
                ]
            )
        self._index = EditIndex(
            keep_last_utf8_bytes(PackedTexts.of(trimmed)), edit_rate, recall
        )
        self._short = ahocorasick.Automaton()
        for item_idx, item in enumerate(self._items):
            if 0 < len(item) < MIN_ITEM_LENGTH:
                for segment in _split_segments(item, self._edits[item_idx] + 1):
                    self._short.add_word(
                        segment, [*self._short.get(segment, ()), item_idx]
                    )
        self._short.make_automaton()

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, edit distance)`` for each item found in a text."""
        normalised = normalise_texts(texts)
        strings = normalised.to_arrow(pa.string())
        characters = keep_last_utf8_bytes(normalised)
        candidates = defaultdict(lambda: defaultdict(set))
        for midpoints, item_indices in self._index.collisions(characters):
            rows = np.searchsorted(characters.offsets, midpoints, side="right") - 1
            positions = midpoints - characters.offsets[rows]
            for row, item_idx, position in zip(
                rows.tolist(), item_indices.tolist(), positions.tolist()
            ):
                candidates[row][item_idx].add(position)
        if len(self._short):
            for row, text in enumerate(strings.to_pylist()):
                for item_idx, position in self._short_items_in(text):
                    candidates[row][item_idx].add(position)
        for row, positions_by_item in candidates.items():
            text = strings[row].as_py()
            for item_idx, positions in positions_by_item.items():
                if distances := list(
                    self._distances(item_idx, text, sorted(positions))
                ):
                    yield row, item_idx, min(distances)

    def _short_items_in(self, text: str) -> Iterator[tuple[int, int]]:
        for match_end, item_indices in self._short.iter(text):
            for item_idx in item_indices:
                bounds = (match_end + 1 - len(self._items[item_idx]), match_end + 1)
                if self._edits[item_idx] or not any(
                    _splits_word(text, bound) for bound in bounds
                ):
                    yield item_idx, match_end

    def _distances(self, number: int, text: str, positions: list[int]) -> Iterator[int]:
        item = self._items[number]
        max_edits = self._edits[number]
        radius, regions = len(item) + max_edits, []
        for position in positions:
            if not regions or position - radius > regions[-1][1]:
                regions.append([max(position - radius, 0), None])
            regions[-1][1] = position + radius
        for start, end in regions:
            region = text[start:end]
            if item in region:
                yield 0
            elif _passes_segment_filter(max_edits, item, region):
                if (distance := substring_edit_distance(item, region)) <= max_edits:
                    yield distance


def _split_segments(item: str, count: int) -> set[str]:
    return {
        item[len(item) * n // count : len(item) * (n + 1) // count]
        for n in range(count)
    }


def _get_overlapping_part(item: str, part: int, n_parts: int) -> str:
    """Return one of ``n_parts`` overlapping parts of ``item``.

    The overlap ensures that every window fits within a part, and that each part uses the same
    window size as the whole item.
    """
    overlap = 3 * STRIDES[-1]
    start, end = (len(item) * part_idx // n_parts for part_idx in (part, part + 1))
    return item[max(start - overlap, 0) : end + overlap]


def _splits_word(text: str, place: int) -> bool:
    """Return whether the offset ``place`` falls inside a word.

    Caseless scripts may not use spaces, so any offset in them counts as a word boundary.
    """
    adjacent_chars = text[place - 1 : place + 1]
    return len(adjacent_chars) == 2 and all(
        char.islower() or char.isdigit() for char in adjacent_chars
    )


def _passes_segment_filter(edit_budget: int, item: str, text: str) -> bool:
    """Return whether ``text`` could contain ``item`` within ``edit_budget`` edits.

    An edit affects at most one segment, so the missing segments give a lower bound on the distance.
    """
    if len(text) < len(item) - edit_budget:
        return False
    for start in range(0, len(item), _SEGMENT_CHARS):
        edit_budget -= item[start : start + _SEGMENT_CHARS] not in text
        if edit_budget < 0:
            return False
    return True


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.1,
    recall: float = 0.9,
    block_chars: int = 200_000,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and edit ``distance`` for each benchmark item in a document.

    Matching ignores case, ASCII punctuation and extra whitespace. An item matches if a substring
    of the document is within ``edit_rate`` edits per item character. Exact matches are always
    found, matches at the edit threshold are found with a probability of about ``recall`` or more,
    and nothing beyond the threshold is reported. Items under 18 characters are never missed, but
    those too short to allow an edit match only at word boundaries. Null or empty items never match.
    Documents are deduplicated by id, and null ids are dropped. Identical texts give identical
    results regardless of row order or partitioning.

    Texts are never truncated, an empty table on either side gives no rows, and other columns are
    ignored. If ``earlier`` provides the same documents before a cleaning step, matches in a
    document's previous text are reported too.

    Executors index the benchmark in blocks of about ``block_chars`` characters, splitting longer
    items into overlapping parts. The documents are then scanned once without a shuffle. Each batch
    is searched against one block at a time, so task memory does not grow with the benchmark.
    """
    if not (0 <= edit_rate < 1 and 0 < recall < 1):
        raise ValueError("the edit rate and the recall must lie between 0 and 1")
    add_package_to_worker_path(docs.sparkSession)
    index_files = _build_index_blocks(benchmark, edit_rate, recall, block_chars)
    texts = get_unique_texts(docs)
    if earlier is not None:
        texts = union_by_name(
            [
                texts,
                get_previous_texts(texts, earlier).filter("changed").drop("changed"),
            ]
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_block = lru_cache(maxsize=1)(_load_index_block)
        for batch in batches:
            for file in index_files:
                yield from _find_batch_contamination(batch, *load_block(file))

    matches = stored(
        texts.mapInArrow(search_partition, "doc_id long, item_id long, distance long")
    )
    return matches.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def _build_index_blocks(
    benchmark: DataFrame, edit_rate: float, recall: float, block_chars: int
) -> list[str]:
    """Index each block in a task, write it to the shared directory and return the file paths.

    Each task attempt writes a unique file, so partial output from a lost executor is never read.
    """
    index_dir = (
        f"{require_shared_dir(benchmark.sparkSession)}/edit-index-{uuid.uuid4().hex}"
    )
    items = (
        benchmark.selectExpr("bigint(item_id)", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    items = items.withColumn("n_parts", F.expr(f"1 + length(text) div {block_chars}"))
    items = items.withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
    block_id = (
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) + F.col("part")
    ) % n_blocks

    def write_index_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(col_name, "ascending") for col_name in ("text", "part", "item_id")]
        )
        parts = list(zip(block["part"].to_pylist(), block["n_parts"].to_pylist()))
        detector = ContaminationDetector(
            block["text"].combine_chunks(), edit_rate, recall, parts
        )
        (filesystem, path), filename = resolve_filesystem(index_dir), uuid.uuid4().hex
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{filename}") as stream:
            pickle.dump((detector, block["item_id"].combine_chunks()), stream)
        return pa.table({"file": [f"{index_dir}/{filename}"]})

    blocks = (
        items.withColumn("block", block_id)
        .repartition(n_blocks, "block")
        .groupBy("block")
    )
    return [
        row.file
        for row in blocks.applyInArrow(write_index_block, "file string").collect()
    ]


def _load_index_block(file: str) -> tuple[ContaminationDetector, pa.Array]:
    filesystem, path = resolve_filesystem(file)
    with filesystem.open_input_stream(path) as stream:
        return pickle.load(stream)


def _find_batch_contamination(
    batch: pa.RecordBatch, detector: ContaminationDetector, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
        matches = np.array(list(detector.find(batch["text"][row_slice])), np.int64)
        rows, item_indices, distances = matches.reshape(-1, 3).T
        columns = [
            batch["doc_id"][row_slice].take(rows),
            item_ids.take(item_indices),
            distances,
        ]
        yield pa.record_batch(columns, ["doc_id", "item_id", "distance"])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    earlier: DataFrame | None = None,
    **options: float,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns; see :func:`find_contamination`."""
    docs = deduplicate_by_id(docs)
    matches = find_contamination(docs, benchmark, earlier=earlier, **options)
    contaminated_ids = broadcast_if_small(matches.select("doc_id"))
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, matched item count and closest item.

    Ties on edit distance are broken by the smallest item id, with nulls first.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    match_stats = (
        find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("distance", "item_id")).alias("closest"),
        )
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.distance AS edit_distance",
    )
