"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from funnelkit.llm.arrays import PackedTexts

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096

# Character classes, determined by the leading UTF-8 byte. No two-byte character from U+00C0 on
# is whitespace.
_UNKNOWN, _WIDE, _DIGIT, _LETTER, _STOP, _OTHER_ASCII = range(6)
_BYTE_CLASSES = {
    **dict.fromkeys(range(0xC3, 0xE0), _WIDE),
    **dict.fromkeys(string.punctuation.encode(), _OTHER_ASCII),
    **dict.fromkeys(string.digits.encode(), _DIGIT),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b'!"#$%&)*,.:;?', _STOP),
}
_BYTE_TO_CLASS = bytes(_BYTE_CLASSES.get(byte, _UNKNOWN) for byte in range(256))


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Caching encoder that exactly matches a ``tokenizers`` tokenizer, without adding special tokens.

    A byte-level tokenizer never merges across the start of a word, so its input is split into
    words and only those missing from a size-bounded cache are encoded.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text's ids."""
        packed = PackedTexts.of(texts)
        boundaries = (
            _word_offsets(packed) if self._by_word else np.unique(packed.offsets)
        )
        words = (
            PackedTexts(packed.data, boundaries)
            .to_arrow(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, packed.offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        new_ids = [
            self._encode_each(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks on this Python worker.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    token_texts = PackedTexts.of(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content == token.content.strip() for token in added_tokens)
        and np.array_equal(_word_offsets(token_texts), token_texts.offsets)
    )


def _word_offsets(texts: PackedTexts) -> np.ndarray:
    """Return offsets at which the byte-level pre-tokenizer always splits, regardless of context."""
    data = texts.data
    byte_classes = texts.translated(_BYTE_TO_CLASS).data
    is_non_space = byte_classes != _UNKNOWN
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    is_boundary[2:-1] |= (
        (byte_classes[:-2] > _WIDE) & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
