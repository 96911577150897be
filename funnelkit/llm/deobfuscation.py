"""Deobfuscate words with a noisy-channel model.

Each character of a word may be kept, replaced by a letter it resembles, or deleted if it is a
separator or a repeat. The Viterbi algorithm finds the path through this lattice that minimises the
cost under a character 4-gram model of the corpus plus the channel cost of each edit. Adjacent words
that may be fragments of a single word share a lattice, in which the space between them can be
deleted.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.arrays import (
    SLICE_BYTES,
    PackedTexts,
    keep_last_utf8_bytes,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from funnelkit.session import add_package_to_worker_path

# Maps leetspeak characters and Cyrillic and Greek homoglyphs to their candidate letters.
HOMOGLYPHS = {
    **{"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"},
    **{"@": "a", "$": "s", "!": "i", "|": "il", "+": "t"},
    **{
        "\u0430": "a",
        "\u0441": "c",
        "\u0435": "e",
        "\u0456": "i",
        "\u043e": "o",
        "\u0440": "p",
    },
    **{
        "\u0501": "d",
        "\u0458": "j",
        "\u0455": "s",
        "\u0442": "t",
        "\u0445": "x",
        "\u0443": "y",
    },
    **{
        "\u03b1": "a",
        "\u03b5": "e",
        "\u03b9": "i",
        "\u03bf": "o",
        "\u03c1": "p",
        "\u03c5": "u",
    },
}
# Characters inserted between letters: visible separators, the soft hyphen and zero-width ones.
SEPARATOR_CHARS = " .-_*/~\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Channel costs in nats. A doubled letter is usually valid spelling, while a tripled one is not.
HOMOGLYPH_COST = 1.0
SEPARATOR_COST = 1.0
ELONGATION_COST = 0.5
DOUBLED_LETTER_COST = 7.0
ACCENT_COST = 7.0
FRAGMENT_COST = 10.0

# Model alphabet: word boundary, a to z, three non-ASCII buckets, any digit, any punctuation.
_BOUNDARY, _DIGIT, _SIGN, _SYMBOLS = 0, 30, 31, 32
_BYTE_TO_SYMBOL = np.full(256, _SIGN, np.uint8)
_BYTE_TO_SYMBOL[list(string.whitespace.encode())] = _BOUNDARY
_BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
_BYTE_TO_SYMBOL[list(string.digits.encode())] = _DIGIT
_BYTE_TO_SYMBOL[0x80:] = 27 + np.arange(0x80) % 3
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Placeholder for the space between two candidate word fragments during decoding.
_GAP = "\t"
_LEETSPEAK_TRANSLATION = bytes(
    ord(HOMOGLYPHS.get(chr(byte), chr(byte))[0]) for byte in range(256)
)
_FULL_WIDTH_A = 0xFF41
# Maps each code point in the Latin blocks to its unaccented base character.
_UNACCENTED = np.array(
    [
        ord(unicodedata.normalize("NFD", chr(code_point))[0])
        for code_point in range(0x250)
    ]
)

_EPSILON = -1
_UNITS_PER_NAT = 64
# Long words are decoded in parallel segments of this length, without affecting the result.
_STRETCH = 64
# A *state* encodes a segment and a context. A *token* packs a state with a cost in the low bits.
_COST_BITS = 20
_TOKENS_PER_SEGMENT = _NUM_CONTEXTS << _COST_BITS


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model: the cost of each symbol given the previous three in the word."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Smooth 4-gram counts with Witten-Bell interpolation, down to the uniform distribution."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            n_types = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probs = (order_counts + n_types * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(
            np.rint(-_UNITS_PER_NAT * np.log(probs.ravel() + 1e-7)).astype(np.int16)
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, lowercased and single-spaced."""
        restored = [
            self._restore(texts[row_slice])
            for row_slice in iter_slices(texts, 2 * SLICE_BYTES)
        ]
        return pa.concat_arrays([pa.array([], pa.string()), *restored])

    def _restore(self, texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_trim_whitespace(
            pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        )
        words = _join_spaced_letters(pc.ascii_split_whitespace(lowercased))
        words = _joined(words, self._may_continue(words.values), _GAP)
        encoded = words.values.dictionary_encode()
        decoded = self._decode(PackedTexts.of(encoded.dictionary)).take(encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, decoded), " ")

    def _may_continue(self, words: pa.Array) -> np.ndarray:
        """Flag words that cost less when merged with the previous word.

        All leetspeak is treated as letters. Merging removes the previous word's boundary cost and
        changes the context of the next three symbols.
        """
        ngrams, offsets = _extract_ngrams(
            PackedTexts.of(words).translated(_LEETSPEAK_TRANSLATION)
        )
        starts, ends = offsets[1:-1], offsets[2:]
        end_ngrams = ngrams[starts - 1]
        context = end_ngrams // _SYMBOLS
        savings = self.costs[end_ngrams].astype(np.int32)
        for step in range(_NGRAM_ORDER - 1):
            split_ngrams = ngrams.take(starts + step, mode="clip")
            merged_ngrams = (
                split_ngrams + context * _SYMBOLS ** (step + 1) % _SYMBOLS**_NGRAM_ORDER
            )
            savings += (self.costs[split_ngrams] - self.costs[merged_ngrams]) * (
                starts + step < ends
            )
        adjacent_symbols = np.stack([context % _SYMBOLS, ngrams[starts]])
        are_letters = (
            (adjacent_symbols != _BOUNDARY) & (adjacent_symbols < _DIGIT)
        ).all(axis=0)
        return np.append(
            False, are_letters & (savings > FRAGMENT_COST * _UNITS_PER_NAT)
        )

    def _decode(self, words: PackedTexts) -> pa.Array:
        """Decode words, using a newline as a temporary terminator for each."""
        terminated = np.insert(words.data, words.offsets[1:], ord("\n")).tobytes()
        characters = np.frombuffer(
            terminated.decode().encode("utf-32-le"), np.int32
        ).copy()
        is_full_width = (characters >= _FULL_WIDTH_A) & (
            characters < _FULL_WIDTH_A + 26
        )
        characters[is_full_width] -= _FULL_WIDTH_A - ord("a")
        arcs = _build_substitution_arcs(characters)
        starts, lengths = _find_lattice_spans(characters, arcs.places)
        positions = concat_ranges(starts, lengths)
        identity_arcs = _Arcs(
            positions, characters[positions], np.zeros(len(positions), np.int64)
        )
        best_path = _viterbi(_Arcs.merged([identity_arcs, arcs]), lengths, self.costs)
        characters[best_path.places] = best_path.readings
        characters[characters == ord(_GAP)] = ord(" ")
        text = characters[characters != _EPSILON].tobytes().decode("utf-32-le")
        return pc.split_pattern(pa.array([text]), "\n").values


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character 4-grams. Contexts never cross a word boundary."""
    return np.bincount(
        _extract_ngrams(PackedTexts.of(pc.utf8_lower(texts)))[0],
        minlength=_SYMBOLS**_NGRAM_ORDER,
    )


def _extract_ngrams(texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each character and each end of text, plus the text offsets."""
    characters = keep_last_utf8_bytes(texts)
    symbols = characters.translated(_BYTE_TO_SYMBOL.tobytes()).data
    symbols = np.pad(
        np.insert(symbols, characters.offsets[1:], _BOUNDARY), (_NGRAM_ORDER - 1, 0)
    )
    ngrams = symbols[_NGRAM_ORDER - 1 :].astype(np.uint32)
    in_word = np.ones(len(ngrams), bool)
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = symbols[_NGRAM_ORDER - 1 - lag : -lag] * in_word
        ngrams += lagged_symbols * np.uint32(_SYMBOLS**lag)
        in_word = lagged_symbols != _BOUNDARY
    return ngrams, characters.offsets + np.arange(len(texts.offsets))


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a 4-gram model on all texts. At most 32 ** 4 counts are collected to the driver."""
    add_package_to_worker_path(docs.sparkSession)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * SLICE_BYTES):
                counts += count_ngrams(batch["text"][row_slice])
        yield pa.record_batch(
            {"ngram": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition_ngrams, "ngram long, uses long"
    )
    sparse_counts = (
        partial_counts.groupBy("ngram").agg(F.sum("uses").alias("uses")).toArrow()
    )
    dense_counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    dense_counts[sparse_counts["ngram"].to_numpy()] = sparse_counts["uses"].to_numpy()
    return CharacterModel.from_counts(dense_counts)


class _Arcs(NamedTuple):
    """Lattice arcs, each with a position, an output code point (epsilon to delete) and a cost."""

    places: np.ndarray
    readings: np.ndarray
    costs: np.ndarray

    @classmethod
    def at(
        cls, positions: np.ndarray, output: np.ndarray | int, cost_nats: float
    ) -> _Arcs:
        cost = round(cost_nats * _UNITS_PER_NAT)
        return cls(
            positions,
            np.full(len(positions), output, np.int32),
            np.full(len(positions), cost),
        )

    @classmethod
    def merged(cls, arc_groups: list[_Arcs]) -> _Arcs:
        combined = cls(*map(np.concatenate, zip(*arc_groups)))
        return combined.take(np.argsort(combined.places, kind="stable"))

    def take(self, rows: np.ndarray) -> _Arcs:
        return _Arcs(*(field[rows] for field in self))


def _symbols(characters: np.ndarray) -> np.ndarray:
    return _BYTE_TO_SYMBOL.take(
        np.where(characters < 0x80, characters, characters & 0x3F | 0x80)
    )


def _join_spaced_letters(words: pa.ListArray) -> pa.ListArray:
    """Merge each run of three or more single characters into one word, keeping the spaces."""
    offsets = words.offsets.to_numpy()
    is_single_char = (
        pc.utf8_length(pc.ascii_rtrim(words.values, ".,;:?")).to_numpy() == 1
    )
    is_continuation = np.zeros(len(is_single_char) + 2, bool)
    is_continuation[1:-2] = is_single_char[1:] & is_single_char[:-1]
    is_continuation[offsets] = False
    is_continuation[1:-1] &= is_continuation[:-2] | is_continuation[2:]
    return _joined(words, is_continuation[:-2], " ")


def _joined(
    words: pa.ListArray, is_continuation: np.ndarray, separator: str
) -> pa.ListArray:
    """Join each word flagged by ``is_continuation`` to the previous word in the same text."""
    offsets = words.offsets.to_numpy()
    is_start = np.append(~is_continuation, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(starts, words.values), separator)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), joined
    )


def _build_substitution_arcs(characters: np.ndarray) -> _Arcs:
    """Build all substitution and deletion arcs, skipping words without an ASCII letter."""
    symbols = _symbols(characters)
    is_end = characters == ord("\n")
    ends = np.flatnonzero(is_end)
    is_letter = (symbols != _BOUNDARY) & (symbols <= 26)
    has_letter = np.logical_or.reduceat(is_letter, np.append(0, ends[:-1] + 1))
    positions = np.flatnonzero(~(is_letter | is_end))
    positions = positions[has_letter[np.searchsorted(ends, positions)]]
    special_chars = characters[positions]
    is_interior = ~is_end[positions - 1] & ~is_end[positions + 1]
    is_exclamation = (special_chars == ord("!")) & (
        is_end[positions + 1] | (characters[positions + 1] == ord("!"))
    )
    arcs = [
        _Arcs.at(
            positions[(special_chars == ord(glyph)) & ~is_exclamation],
            ord(letter),
            HOMOGLYPH_COST,
        )
        for glyph, letters in HOMOGLYPHS.items()
        for letter in letters
    ]
    wildcards = positions[
        (special_chars == ord("*"))
        & is_letter[positions - 1]
        & is_letter[positions + 1]
    ]
    arcs += [_Arcs.at(wildcards, ord(vowel), HOMOGLYPH_COST) for vowel in "aeiou"]
    unaccented = _UNACCENTED.take(special_chars, mode="clip")
    has_accent = (special_chars >= 0x80) & (unaccented < 0x80)
    arcs.append(_Arcs.at(positions[has_accent], unaccented[has_accent], ACCENT_COST))
    separators = positions[
        np.isin(special_chars, list(map(ord, SEPARATOR_CHARS))) & is_interior
    ]
    arcs.append(_Arcs.at(separators, _EPSILON, SEPARATOR_COST))
    arcs.append(
        _Arcs.at(positions[special_chars == ord(_GAP)], _EPSILON, FRAGMENT_COST)
    )

    repeats = np.flatnonzero(characters[1:] == characters[:-1]) + 1
    is_leetspeak = np.isin(characters[repeats], list(b"@$"))
    repeats = repeats[is_leetspeak | ~np.isin(symbols[repeats], [_BOUNDARY, _SIGN])]
    repeats = repeats[has_letter[np.searchsorted(ends, repeats)]]
    is_elongated = (characters[repeats - 2] == characters[repeats]) | (
        characters[repeats + 1] == characters[repeats]
    )
    arcs.append(_Arcs.at(repeats[is_elongated], _EPSILON, ELONGATION_COST))
    arcs.append(_Arcs.at(repeats[~is_elongated], _EPSILON, DOUBLED_LETTER_COST))
    return _Arcs.merged(arcs)


def _find_lattice_spans(
    characters: np.ndarray, arc_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word with more than one candidate decoding."""
    ends = np.flatnonzero(characters == ord("\n"))
    word_indices = np.searchsorted(ends, arc_positions)
    word_indices = word_indices[find_run_starts(word_indices)]
    starts = np.append(0, ends + 1)[word_indices]
    return starts, ends[word_indices] - starts


def _viterbi(arcs: _Arcs, lengths: np.ndarray, ngram_costs: np.ndarray) -> _Arcs:
    """Return the minimum-cost path through each lattice, regardless of its length."""
    segments = _LatticeSegments(arcs, lengths, ngram_costs)
    trellis = list(segments.advance(segments.settled_entries()))
    exit_states = segments.exits_on_path(trellis)
    path_rows = np.empty(0, np.int64)
    path_arcs = [path_rows]
    for step in reversed(trellis):
        states = step.states[step.finished]
        path_rows = np.concatenate(
            [path_rows, step.finished[exit_states[states // _NUM_CONTEXTS] == states]]
        )
        path_arcs.append(step.arcs[path_rows])
        path_rows = step.parents[path_rows]
    return arcs.take(np.concatenate(path_arcs))


class _ViterbiStep(NamedTuple):
    """The minimum cost, backpointer and segment entry state for each state after a character."""

    states: np.ndarray
    costs: np.ndarray
    origins: np.ndarray
    parents: np.ndarray
    arcs: np.ndarray
    finished: np.ndarray


class _LatticeSegments:
    """Lattices split into segments that are decoded in parallel, one character per step."""

    def __init__(
        self, arcs: _Arcs, lengths: np.ndarray, ngram_costs: np.ndarray
    ) -> None:
        n_segments = -(-lengths // _STRETCH)
        remaining = np.repeat(lengths, n_segments) - _STRETCH * concat_ranges(
            0, n_segments
        )
        self._lengths = np.minimum(remaining, _STRETCH)
        self._ends_word = remaining <= _STRETCH
        self._arcs, self._model, self._columns = (
            arcs,
            ngram_costs,
            counts_to_offsets(self._lengths),
        )
        self._arcs_before = np.append(find_run_starts(arcs.places), len(arcs.places))
        self._symbols = _symbols(np.maximum(arcs.readings, 0))

    def settled_entries(self) -> np.ndarray:
        """Compute each segment's entry tokens from the exit tokens of the previous segment.

        Each segment is initialised as a new word and decoded again until its entry tokens converge
        (Maleki et al., 2014). A context affects only the next three symbols, so a token that trails
        the best by more than their maximum cost can be safely pruned.
        """
        beam_width = (_NGRAM_ORDER - 1) * int(self._model.max())
        changed = entry_tokens = np.arange(len(self._lengths)) * _TOKENS_PER_SEGMENT
        while len(changed := changed[~self._ends_word[changed // _TOKENS_PER_SEGMENT]]):
            *_, last_step = self.advance(changed)
            next_segments = last_step.states // _NUM_CONTEXTS + 1
            run_starts = find_run_starts(last_step.states // _NUM_CONTEXTS)
            min_costs = np.minimum.reduceat(last_step.costs, run_starts)
            relative_costs = last_step.costs - np.repeat(
                min_costs, np.diff(run_starts, append=len(next_segments))
            )
            new_tokens = (
                (last_step.states + _NUM_CONTEXTS) << _COST_BITS | relative_costs
            )[relative_costs <= beam_width]
            is_replaced = np.isin(entry_tokens // _TOKENS_PER_SEGMENT, next_segments)
            changed_segments = (
                np.setxor1d(entry_tokens[is_replaced], new_tokens)
                // _TOKENS_PER_SEGMENT
            )
            entry_tokens = np.concatenate([entry_tokens[~is_replaced], new_tokens])
            changed = new_tokens[
                np.isin(new_tokens // _TOKENS_PER_SEGMENT, changed_segments)
            ]
        return np.sort(entry_tokens)

    def advance(self, tokens: np.ndarray) -> Iterator[_ViterbiStep]:
        """Run the forward pass from ``tokens`` to their segment ends. A word has one final state."""
        origin, cost = np.divmod(tokens, 1 << _COST_BITS)
        segment, context = np.divmod(origin, _NUM_CONTEXTS)
        for step in range(self._lengths[segment].max(initial=0)):
            active = np.flatnonzero(self._lengths[segment] > step)
            column = self._columns[segment[active]] + step
            n_arcs = self._arcs_before[column + 1] - self._arcs_before[column]
            parent = np.repeat(active, n_arcs)
            arc = concat_ranges(self._arcs_before[column], n_arcs)
            segment = segment[parent]
            context = context[parent]
            symbol = self._symbols[arc]
            is_emitting = self._arcs.readings[arc] != _EPSILON
            ngram = context * _SYMBOLS + symbol
            cost = (
                cost[parent] + self._arcs.costs[arc] + self._model[ngram] * is_emitting
            )
            context = np.where(
                is_emitting, ngram % _NUM_CONTEXTS * (symbol != _BOUNDARY), context
            )

            is_last = self._lengths[segment] == step + 1
            is_word_end = is_last & self._ends_word[segment]
            cost[is_word_end] += self._model[
                context[is_word_end] * _SYMBOLS + _BOUNDARY
            ]
            context[is_word_end] = 0
            state = segment * _NUM_CONTEXTS + context
            order = np.argsort(state << _COST_BITS | cost, kind="stable")
            best = order[find_run_starts(state[order])]
            segment = segment[best]
            context = context[best]
            cost = cost[best]
            parent = parent[best]
            origin = origin[parent]
            yield _ViterbiStep(
                state[best],
                cost,
                origin,
                parent,
                arc[best],
                np.flatnonzero(is_last[best]),
            )

    def exits_on_path(self, trellis: list[_ViterbiStep]) -> np.ndarray:
        """Return each segment's exit state on the minimum-cost path through its word."""
        exit_states = np.arange(len(self._lengths)) * _NUM_CONTEXTS
        is_continuation = np.append(False, ~self._ends_word)
        entry_by_exit = {}
        for step in trellis:
            rows = step.finished[
                is_continuation[step.states[step.finished] // _NUM_CONTEXTS]
            ]
            entry_by_exit.update(
                zip(step.states[rows].tolist(), step.origins[rows].tolist())
            )
        for segment in np.flatnonzero(is_continuation)[::-1]:
            exit_states[segment - 1] = (
                entry_by_exit[exit_states[segment]] - _NUM_CONTEXTS
            )
        return exit_states
