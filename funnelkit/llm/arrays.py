"""Vectorized NumPy helpers for Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so process batches in slices this size.
SLICE_BYTES = 1 << 20
# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class PackedTexts(NamedTuple):
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> PackedTexts:
        """Pack an Arrow string or binary array, treating nulls as empty."""
        filled = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to an Arrow binary or string array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def translated(self, table: bytes) -> PackedTexts:
        """Return the texts with every byte replaced by its entry in ``table``."""
        return PackedTexts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)


class HashedWords(NamedTuple):
    """Parallel arrays of each word's text index, byte length and 64-bit hash, in word order."""

    owners: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [*find_run_starts(ends // target_bytes).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: PackedTexts) -> HashedWords:
    """Split the texts on ASCII whitespace (space, tab, LF, VT, FF and CR) and hash each word."""
    in_word = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64(texts.data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return mix64(
            (blocks[positions] << unused_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(
            starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        ),
    )
    return HashedWords(texts.owners(starts), lengths, hashes)


def select_bytes(texts: PackedTexts, mask: np.ndarray) -> PackedTexts:
    """Return the texts with only the bytes where ``mask`` is true."""
    dropped_before = np.searchsorted(np.flatnonzero(~mask), texts.offsets)
    return PackedTexts(texts.data[mask], texts.offsets - dropped_before)


def keep_last_utf8_bytes(texts: PackedTexts) -> PackedTexts:
    """Keep only the last byte of each UTF-8 character, so that offsets count characters."""
    is_last = np.ones(len(texts.data), bool)
    is_last[:-1] = texts.data[1:] & 0xC0 != 0x80
    return select_bytes(texts, is_last)
