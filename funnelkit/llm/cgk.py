"""An LSH index for finding text windows within a small edit distance of the indexed items.

The random walk of Chakraborty, Goldenberg and Koucký (2016) turns a small edit distance into a
small Hamming distance, and sampling coordinates of the embedding gives a locality-sensitive hash
(Zhang and Zhang, 2017). Texts are windowed at a fixed stride and items at every position, so a
match can be found at any alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from funnelkit.llm.arrays import (
    GOLDEN_GAMMA,
    PackedTexts,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)

# A window is two strides long. Each item uses the longest window that fits in any match at any
# alignment. Distortion is quadratic in the edit count, so the longest items span several windows.
STRIDES = (6, 12, 24, 48)
MIN_ITEM_LENGTH = 3 * STRIDES[0]

# Recall is estimated on excerpts for items at least this many strides long.
_LONG_ITEM_STRIDES = 18
_SAMPLED_STEPS = 8
_MIN_STEPS = 20
_WINDOWS_PER_BATCH = 1 << 13
_RECALL_TRIALS = 2000
_MAX_WALKS = 200
# An edit replaces one symbol with this many: 0 (deletion), 1 (substitution) or 2 (insertion).
_EDIT_TYPE_COMBINATIONS = ((0,), (1,), (2,), (0, 1, 2))


@dataclass(frozen=True)
class RandomWalk:
    """A random CGK embedding and the steps sampled by each of its hash tables."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, window_size: int, rng: np.random.Generator) -> RandomWalk:
        """Generate a walk that, on average, reads at least to the start of the next window.

        A longer walk would read the text twice and accumulate more edits before its last samples.
        """
        n_steps = max(window_size, _MIN_STEPS)
        strata = np.linspace(0, n_steps, _SAMPLED_STEPS + 1).astype(int)
        samples = rng.integers(
            strata[:-1], strata[1:], (max(4, window_size // 12), _SAMPLED_STEPS)
        )
        coins = rng.integers(0, 256, (n_steps, 2), np.uint8)
        return cls(coins | np.array([1, 0], np.uint8), samples)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the symbol read at each step for each window.

        A random bit derived from the step and symbol decides whether the walk advances. Each row of
        ``windows`` must be padded to the number of steps.
        """
        flat = windows.ravel()
        positions = np.arange(len(windows)) * windows.shape[1]
        embedded = np.empty((len(self.coins), len(windows)), np.uint8)
        for symbols, (factor, shift) in zip(embedded, self.coins):
            flat.take(positions, out=symbols, mode="clip")
            positions += (symbols * factor + shift) >> 7
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the sampled symbols for each table and window."""
        embedded = self.embed(windows)
        sampled = np.empty((len(self.samples), len(windows), _SAMPLED_STEPS), np.uint8)
        for sample_index, steps in enumerate(self.samples.T):
            sampled[:, :, sample_index] = embedded[steps]
        keys = sampled.view(np.uint64)[:, :, 0]
        keys += mix64(np.arange(len(self.samples)))[:, None]
        keys *= GOLDEN_GAMMA
        return keys


@dataclass(frozen=True)
class _LshTables:
    """The items' hash keys for one walk, with a bitset prefilter that rejects most other keys."""

    walk: RandomWalk
    keys: np.ndarray
    items: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(
        cls,
        walk: RandomWalk,
        items: PackedTexts,
        item_ids: np.ndarray,
        window_size: int,
    ) -> _LshTables:
        counts = np.diff(items.offsets)[item_ids] - window_size + 1
        batches = _iter_window_batches(
            items.data, concat_ranges(items.offsets[item_ids], counts), window_size
        )
        keys = np.hstack([walk.keys(windows) for _, windows in batches]).ravel()
        key_item_ids = np.tile(np.repeat(item_ids, counts), len(walk.samples)).astype(
            np.int32
        )
        order = np.argsort(keys, kind="stable")
        order = order[find_run_starts(keys[order] + mix64(key_item_ids[order]))]
        is_set = np.zeros(64 << len(order).bit_length(), bool)
        is_set[keys >> (65 - len(is_set).bit_length())] = True
        return cls(
            walk,
            keys[order],
            key_item_ids[order],
            np.packbits(is_set, bitorder="little"),
        )

    def probe(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and item index of every hash collision."""
        keys = self.walk.keys(windows).ravel()
        slots = (keys >> (62 - len(self.bits).bit_length())).view(np.int64)
        is_set = (
            self.bits.take(slots >> 3, mode="clip") >> (slots.astype(np.uint8) & 7) & 1
        )
        candidates = np.flatnonzero(is_set.view(bool))
        bucket_starts = np.searchsorted(self.keys, keys[candidates])
        is_match = self.keys.take(bucket_starts, mode="clip") == keys[candidates]
        candidates = candidates[is_match]
        bucket_starts = bucket_starts[is_match]
        counts = (
            np.searchsorted(self.keys, keys[candidates], side="right") - bucket_starts
        )
        return (
            np.repeat(candidates % len(windows), counts),
            self.items[concat_ranges(bucket_starts, counts)],
        )


class EditIndex:
    """LSH tables, grouped by size class, over items encoded as one non-zero byte per character.

    Walks are added to a class until it reaches ``recall``, with a margin of two standard errors, on
    copies randomly edited at the full ``edit_rate``. This must hold for deletions, substitutions
    and insertions separately, and for a mix of them. Exact copies always collide.
    Items shorter than ``MIN_ITEM_LENGTH`` are not indexed and must be handled by the caller.
    """

    def __init__(
        self, items: PackedTexts, edit_rate: float, recall: float, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        lengths = np.diff(items.offsets)
        min_match_lengths = np.maximum(
            lengths - (edit_rate * lengths).astype(int), MIN_ITEM_LENGTH
        )
        size_classes = np.searchsorted(
            3 * np.array(STRIDES), min_match_lengths, side="right"
        )
        size_classes[lengths < MIN_ITEM_LENGTH] = 0
        self.tables = {
            stride: _build_tables_for_recall(
                items, item_ids, stride, edit_rate, recall, rng
            )
            for size_class, stride in enumerate(STRIDES, 1)
            if (item_ids := np.flatnonzero(size_classes == size_class)).size
        }

    def collisions(self, texts: PackedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches as window midpoints and item indices."""
        for stride, tables in self.tables.items():
            yield from _find_collisions(texts, stride, tables)


def _window_starts(texts: PackedTexts, window_size: int) -> np.ndarray:
    """Return window start offsets: one per stride of each text, the last aligned to its end."""
    stride = window_size // 2
    lengths = np.diff(texts.offsets)
    counts = np.where(lengths >= window_size, (lengths - 1) // stride, 0)
    starts = np.repeat(texts.offsets[:-1], counts) + stride * concat_ranges(0, counts)
    return np.minimum(starts, np.repeat(texts.offsets[1:] - window_size, counts))


def _iter_window_batches(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        padded = np.zeros((len(batch_starts), 2 * window_size), np.uint8)
        padded[:, :window_size] = np.lib.stride_tricks.sliding_window_view(
            data, window_size
        )[batch_starts]
        yield batch_starts, padded


def _find_collisions(
    texts: PackedTexts, stride: int, tables: list[_LshTables]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    window_size = 2 * stride
    for starts, windows in _iter_window_batches(
        texts.data, _window_starts(texts, window_size), window_size
    ):
        for walk_tables in tables:
            window_ids, item_ids = walk_tables.probe(windows)
            yield starts[window_ids] + stride, item_ids


def _build_tables_for_recall(
    items: PackedTexts,
    item_ids: np.ndarray,
    stride: int,
    edit_rate: float,
    recall: float,
    rng: np.random.Generator,
) -> list[_LshTables]:
    expected_ids = np.tile(
        np.resize(rng.permutation(item_ids), _RECALL_TRIALS),
        len(_EDIT_TYPE_COMBINATIONS),
    )
    edited_texts = [
        _simulate_edits(
            items,
            item_id,
            edit_rate,
            _EDIT_TYPE_COMBINATIONS[trial // _RECALL_TRIALS],
            stride,
            rng,
        )
        for trial, item_id in enumerate(expected_ids)
    ]
    max_misses = _RECALL_TRIALS * (1 - recall) - 2 * math.sqrt(
        _RECALL_TRIALS * recall * (1 - recall)
    )
    tables, missed_trials = [], np.arange(len(edited_texts))
    while np.bincount(missed_trials // _RECALL_TRIALS).max(initial=0) > max(
        max_misses, 0
    ):
        if len(tables) == _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at an edit rate of {edit_rate}"
            )
        tables.append(
            _LshTables.build(
                RandomWalk.draw(2 * stride, rng), items, item_ids, 2 * stride
            )
        )
        lengths = [len(edited_texts[trial]) for trial in missed_trials]
        missed_texts = PackedTexts(
            np.concatenate([edited_texts[trial] for trial in missed_trials]),
            counts_to_offsets(lengths),
        )
        trial_by_position = np.repeat(missed_trials, lengths)
        for midpoints, matched_ids in _find_collisions(
            missed_texts, stride, tables[-1:]
        ):
            trials = trial_by_position[midpoints]
            missed_trials = np.setdiff1d(
                missed_trials, trials[expected_ids[trials] == matched_ids]
            )
    return tables


def _simulate_edits(
    items: PackedTexts,
    item_id: int,
    edit_rate: float,
    edit_types: tuple[int, ...],
    stride: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply random edits to an item and pad it with random symbols to a multiple of ``stride``.

    Long items are reduced to a random excerpt, which underestimates their recall.
    """
    symbols = items.data[items.offsets[item_id] : items.offsets[item_id + 1]]
    if len(symbols) >= _LONG_ITEM_STRIDES * stride:
        symbols = symbols[rng.integers(len(symbols) - 3 * stride + 1) :][: 3 * stride]
    symbols = symbols.tolist()
    n_edits = int(edit_rate * len(symbols))
    positions = np.sort(rng.choice(len(symbols), n_edits, replace=False))[::-1]
    for position, edit_type, new_symbol in zip(
        positions, rng.choice(edit_types, n_edits), rng.choice(items.data, n_edits)
    ):
        symbols[position : position + 1] = [new_symbol, symbols[position]][:edit_type]
    padded = rng.choice(items.data, (len(symbols) // stride + 4) * stride)
    start = stride + rng.integers(stride)
    padded[start : start + len(symbols)] = symbols
    return padded
