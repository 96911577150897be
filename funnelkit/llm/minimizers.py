"""Split texts into overlapping chunks so that identical windows get the same key.

A window's key is its minimizer (Roberts et al., 2004): the smallest hash among its k-mers, or
substrings of a fixed shorter length. Adjacent windows usually share it and are merged into one chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from funnelkit.llm.arrays import (
    GOLDEN_GAMMA,
    PackedTexts,
    sliding_uint64,
    concat_ranges,
    find_run_starts,
)

_WINDOWS_PER_PASS = 1 << 15


class Chunks(NamedTuple):
    """Byte ranges of the texts. A chunk can hold duplicate windows only if its minimizer ``recurs``."""

    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


def split_into_chunks(texts: PackedTexts, window_size: int, kmer_size: int) -> Chunks:
    """Split texts into chunks of under ``2 * window_size`` bytes, with each window in exactly one."""
    n_windows = len(texts.data) - window_size + 1
    key_starts, keys, repeat_offsets = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for offset in range(0, n_windows, _WINDOWS_PER_PASS):
        # Consecutive passes overlap by one window.
        hashes = _rolling_hashes(
            texts.data[offset : offset + _WINDOWS_PER_PASS + window_size], kmer_size
        )
        minimizers = _sliding_minima(hashes, window_size - kmer_size + 1)
        run_starts = find_run_starts(minimizers)[1 if offset else 0 :]
        key_starts.append(offset + run_starts)
        keys.append(minimizers[run_starts])
        repeat_offsets.append(
            offset + np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:])
        )
    key_starts, keys, repeat_offsets = map(
        np.concatenate, (key_starts, keys, repeat_offsets)
    )

    start_limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([key_starts, texts.offsets, start_limits]))
    boundaries = boundaries[find_run_starts(boundaries)]
    fits_in_text = boundaries[:-1] < start_limits[texts.owners(boundaries[:-1])]
    span_starts = boundaries[:-1][fits_in_text]
    span_ends = boundaries[1:][fits_in_text]
    chunk_counts = -((span_starts - span_ends) // window_size)
    starts = np.repeat(span_starts, chunk_counts) + window_size * concat_ranges(
        0, chunk_counts
    )
    last_windows = (
        np.minimum(starts + window_size, np.repeat(span_ends, chunk_counts)) - 1
    )
    return Chunks(
        starts,
        last_windows - starts + window_size,
        keys[np.searchsorted(key_starts, starts, side="right") - 1].view(np.int64),
        np.searchsorted(repeat_offsets, last_windows)
        > np.searchsorted(repeat_offsets, starts),
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] << (64 - 8 * width)
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN_GAMMA
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
