"""Split a batch of texts into words without allocating a Python object per word."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickloom.llm.ragged import (
    from_binary,
    hash_columns,
    row_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in text order. Word ``i`` is ``distinct[codes[i]]``."""

    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, detached: bytes = b""
) -> Words:
    """Split texts on ASCII separators. A ``detached`` character also starts a new word if it follows an ASCII letter.

    ``starts`` and ``ends`` are byte offsets from the start of the first text.
    """
    data, sizes = from_binary(texts)
    words_per_text, starts, ends, in_word = _find_words(
        data, sizes, separators, detached
    )
    encoded = to_binary(data[in_word], ends - starts).dictionary_encode()
    return Words(
        words_per_text, starts, ends, encoded.indices.to_numpy(), encoded.dictionary
    )


def _find_words(
    data: np.ndarray, sizes: np.ndarray, separators: bytes, detached: bytes = b""
) -> tuple:
    """Return the word count per text, the words' start and end offsets, and a mask of the bytes within words."""
    text_offsets = row_offsets(sizes)
    in_word = np.pad(~bytes_isin(data, separators), 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    if detached:
        detached_offsets = np.flatnonzero(bytes_isin(data, detached))
        continues_word[
            detached_offsets[
                bytes_isin(data[detached_offsets - 1], string.ascii_letters.encode())
            ]
        ] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    return np.diff(np.searchsorted(starts, text_offsets)), starts, ends, in_word[1:-1]


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a signed 64-bit hash of each word in text order, and the word count per text.

    Words are read in place in 8-byte blocks, which is cheaper than deduplicating them first. Each block is hashed
    with its distance from the end of the word, and a word's hash is the sum of its block hashes.
    """
    data, sizes = from_binary(texts)
    words_per_text, starts, ends, _ = _find_words(data, sizes, WHITE_SPACE)
    byte_windows = np.ndarray(
        (len(data) + 1,), "<u8", np.pad(data, (0, 8)), strides=(1,)
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash_columns(
            byte_windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            remaining,
        ).view(np.int64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) >> 3
    offsets = np.repeat(starts[long_idx], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    hashes[long_idx] += row_sums(
        hash_blocks(offsets, np.repeat(ends[long_idx], n_extra_blocks) - offsets),
        n_extra_blocks,
    )
    return hashes, words_per_text


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words)).view(
        np.int64
    )


def code_points_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to code point offsets."""
    return offsets - np.searchsorted(np.flatnonzero(data >> 6 == 0b10), offsets)


class WordCache:
    """Caches one value per word, limited to about ``max_bytes`` of words and values."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = pa.nulls(0)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the values for distinct binary ``words``, computing all cache misses in one call."""
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        request_idx = pc.index_in(self._words, value_set=words)
        slots = np.full(len(words), -1)
        slots[request_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            request_idx.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(slots < 0)
        slots[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        new_values = compute(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays(
            [self._values.cast(new_values.type), new_values]
        )
        return self._values.take(slots)
