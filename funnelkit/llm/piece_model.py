"""SentencePiece BPE tokenisation (Kudo and Richardson, 2018) for Arrow batches.

BPE merging is implemented here with a priority queue of adjacent symbol pairs. The
``sentencepiece`` library provides the vocabulary and normalisation rules, and is the reference
implementation that results are validated against.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from funnelkit.errors import OutputValidationError
from funnelkit.llm.arrays import PackedTexts, counts_to_offsets

SPACE = "▁"

_MAX_CACHED_SEGMENTS = 1 << 19
_MAX_CACHED_LENGTH = 32
_PAIR_BITS = 20
# Appending these protobuf fields to a model clears its character map and disables the dummy prefix
# and whitespace collapsing, so already normalised text passes through unchanged.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"
# Neither byte is valid UTF-8. 0xFF marks a control piece; 0xFE represents a literal 0xFE or 0xFF.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"
_ESCAPED_BYTES = {**dict.fromkeys(range(0xDC80, 0xDCFF), "�"), 0xDCFF: None}


def merge_symbols(text: str, costs: Mapping[str, float]) -> Iterator[str]:
    """Apply BPE merges, starting from single characters, until no adjacent pair forms a piece.

    A min-heap orders candidate pairs by cost (the negated score), then by position. Each merge
    pushes up to two new candidates; entries it invalidates are skipped when popped.
    """
    size, get_cost = len(text), costs.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, i, i + 1, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
                heappush(heap, (cost, prev_starts[start], start, end))
            if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
                heappush(heap, (cost, start, end, ends[end]))
    return (text[start:end] for start, end in enumerate(ends[:size]) if end)


class PieceModel:
    """Encoder and decoder for a serialised SentencePiece BPE model with byte fallback.

    Raises :class:`OutputValidationError` if a result differs from the ``sentencepiece`` library's.
    Non-BPE models are detected by the same check.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=model_proto, num_threads=1
        )
        self._library_on_segments = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION, num_threads=1
        )
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        initial_surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            surface = initial_surface = processor.decode([piece_id]).encode()
            if processor.is_byte(piece_id):
                raw_byte = bytes.fromhex(piece[3:-1])
                self._byte_ids[raw_byte[0]] = piece_id
                surface = initial_surface = raw_byte.replace(
                    _CONTROL_BYTE, _INVALID_BYTE
                )
            elif processor.is_control(piece_id):
                surface = initial_surface = _CONTROL_BYTE
            elif not processor.is_unknown(piece_id):
                self._ids[piece], surface = piece_id, piece.replace(SPACE, " ").encode()
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        if len(self._byte_ids) != 256:
            raise ValueError("the model must have a piece for every byte")

        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._is_control = np.array([surface == _CONTROL_BYTE for surface in surfaces])
        self._spellings = pa.array(surfaces + initial_surfaces, pa.binary())
        pairs = "".join(
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        )
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        self._may_join[_pair_hashes(pairs)[::2]] = True
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS. Null text is treated as empty.

        A merge cannot span a character pair that appears in no piece, so texts are split at those
        pairs and each distinct segment is encoded once. Every newly encoded segment is validated
        against the ``sentencepiece`` library, as is the batch's entire first text.
        """
        raw_texts = texts.fill_null("").to_pylist()
        normalised = self._library.normalize(raw_texts) if raw_texts else []
        flat = PackedTexts.of(pa.array(normalised, pa.string()))
        is_boundary = np.zeros(len(flat.data) + 1, bool)
        char_starts = np.flatnonzero(flat.data & 0xC0 != 0x80)
        is_boundary[char_starts[1:]] = ~self._may_join[
            _pair_hashes("".join(normalised))
        ]
        is_boundary[flat.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = (
            PackedTexts(flat.data, boundaries).to_arrow(pa.string()).dictionary_encode()
        )
        packed = PackedTexts.of(
            self._packed_ids(segments.dictionary.to_pylist()).take(segments.indices)
        )
        offsets = packed.offsets[np.searchsorted(boundaries, flat.offsets)] // 4
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), packed.data.view(np.int32)
        )
        _check_matches_reference(
            raw_texts[:1], ids[:1].to_pylist(), self._library.encode(raw_texts[:1])
        )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, validating every result against ``sentencepiece``.

        A null list is treated as empty. Control ids produce no text, and each invalid UTF-8 byte
        is replaced with U+FFFD.
        """
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        if not np.all((0 <= flat_ids) & (flat_ids < len(self._is_control))):
            raise ValueError("an id is null or not in the vocabulary")
        # Decode each text's first non-control piece without the leading space added by encoding.
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[flat_ids]), len(flat_ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        surface_indices = flat_ids.copy()
        surface_indices[first_indices[first_indices < offsets[1:]]] += len(
            self._is_control
        )

        surfaces = PackedTexts.of(self._spellings.take(surface_indices))
        text_bytes = (
            PackedTexts(surfaces.data, surfaces.offsets[offsets]).to_arrow().to_pylist()
        )
        texts = list(map(_decode_utf8, text_bytes))
        id_lists = [
            flat_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        _check_matches_reference(
            id_lists,
            texts,
            [self._library.decode(seq) if seq else "" for seq in id_lists],
        )
        return pa.array(texts, pa.string())

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        """Encode distinct segments as packed token id bytes, with an LRU cache for short ones."""
        encoded = {segment: self._cache.pop(segment, None) for segment in segments}
        misses = [segment for segment, packed in encoded.items() if packed is None]
        new_ids = list(map(self._merged, misses))
        _check_matches_reference(
            misses, new_ids, self._library_on_segments.encode(misses)
        )
        encoded.update(
            (segment, array("i", ids).tobytes())
            for segment, ids in zip(misses, new_ids)
        )

        self._cache.update(encoded)
        too_long = [segment for segment in misses if len(segment) > _MAX_CACHED_LENGTH]
        oldest = islice(self._cache, max(len(self._cache) - _MAX_CACHED_SEGMENTS, 0))
        for segment in {*too_long, *oldest}:
            del self._cache[segment]
        return pa.array(list(encoded.values()), pa.binary())

    def _merged(self, segment: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(segment, self._costs):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids


def _pair_hashes(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only results in a missed split."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * np.uint32(40_503) + code_points[1:]) & np.uint32(
        (1 << _PAIR_BITS) - 1
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


def _check_matches_reference(inputs: list, found: list, expected: list) -> None:
    if found != expected:
        failing_input = next(
            x for x, actual, ref in zip(inputs, found, expected) if actual != ref
        )
        raise OutputValidationError(
            f"the sentencepiece library gives another result for {failing_input[:50]!r}"
        )
