"""Tokenize documents with a ``tokenizers`` file and split the token ids into pieces that fit a training sequence."""

import os
import string
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.frames import select_utf8_texts
from tickloom.llm.ragged import (
    from_binary,
    row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    to_binary,
)
from tickloom.llm.tasks import Columns, map_chunks
from tickloom.llm.words import WordCache, split_words

# NumPy dtype of the token ids in a binary ``ids`` column.
TOKEN_TYPE = "<u4"
# Approximate size limit of each Python worker's cache of words and their token ids.
CACHE_BYTES = 16 * 1024**2
_TEXTS_PER_CALL = 16
_WORDS_PER_TEXT = 64
# A rare single-token word, used to delimit words that are concatenated and encoded as one text.
_SEPARATOR = b" \x01 "
_PROBE_TEXT = " It's  4\tWords,\r\n\nthen\x0b\x0c(more) . "


def tokenizer_path(file: str, directory: str | None = None) -> Path:
    """Resolve a tokenizer file path. Relative paths are resolved against ``directory`` (default ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)


def read_tokenizer(file: str, directory: str | None = None) -> str:
    """Return the contents of a ``tokenizers`` file."""
    return tokenizer_path(file, directory).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, caching ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache = WordCache(CACHE_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _detached_signs(self) -> bytes:
        """Punctuation the tokenizer always splits from a preceding letter, so "word," needs no separate cache entry."""
        if not (pre_tokenizer := self._tokenizer.pre_tokenizer):
            return b""

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                piece
                for text in texts
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        punctuation = sorted(set(string.punctuation) - set("".join(self._added)))
        split_chars = (
            char
            for char in punctuation
            if all(
                pre_tokenize(a + char) == pre_tokenize(a, char)
                for a in string.ascii_letters
            )
        )
        return "".join(split_chars).encode()

    @cached_property
    def _word_by_word(self) -> bool:
        text_ids, word_ids = (
            self._encode_each(pa.array(texts))[0]
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return np.array_equal(text_ids, word_ids) and all(
            content.split() == [content] for content in self._added
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._word_by_word:
            return self._encode_each(texts)
        words = split_words(texts, detached=self._detached_signs)
        ids, ids_per_word = from_binary(
            self._ids_of(words.distinct.cast(pa.binary())).take(words.codes), TOKEN_TYPE
        )
        return ids, row_sums(ids_per_word, words.per_text)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, TOKEN_TYPE)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_TYPE))
            sizes += map(len, encoded)
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each`` for single words, but concatenates them to amortize the library's per-text overhead."""
        separator_ids, _ = self._encode_each(pa.array([_SEPARATOR]))
        if len(separator_ids) != 1:
            return self._encode_each(words)
        data, sizes = from_binary(pc.binary_join_element_wise(words, _SEPARATOR, b""))
        _, words_per_text = find_runs(np.arange(len(words)) // _WORDS_PER_TEXT)
        ids, _ = self._encode_each(to_binary(data, row_sums(sizes, words_per_text)))
        ends = np.flatnonzero(ids == separator_ids)
        # Word boundaries are ambiguous if a word contains the separator token, so encode each word separately.
        if len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _ids_of(self, words: pa.Array) -> pa.Array:
        return self._cache.get(
            words,
            lambda uncached: to_binary(*self._encode_words(uncached)).cast(pa.binary()),
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return its pieces as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_length`` ids are split, into full pieces and a remainder. ``start`` is the piece's
    token offset, and ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only the end id. Rows are processed independently, regardless of their document id.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(read_tokenizer(tokenizer_file))
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        select_utf8_texts(docs, id_col, text_col),
        partial(_tokenize_chunk, encoder, max_length, end_id),
        schema,
    )


def _tokenize_chunk(
    encoder: Broadcast, max_length: int, end_id: int, chunk: pa.RecordBatch
) -> Columns:
    ids, sizes = encoder.value.encode(chunk["text"])
    ids = np.insert(ids, np.cumsum(sizes), end_id)
    sizes = sizes + 1
    n_pieces = -(-sizes // max_length)
    doc_idx = row_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    start = piece_idx * max_length
    length = np.minimum(sizes[doc_idx] - start, max_length)
    doc_id = chunk["doc_id"].take(doc_idx)
    return {
        "doc_id": doc_id,
        "piece": piece_idx,
        "start": start,
        "length": length,
        "ids": to_binary(ids, length),
    }
