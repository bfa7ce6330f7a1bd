"""Tokenizer wrappers whose tokens reproduce a text byte for byte, so that two tokenizations can be aligned.

Both backends encode text with a leading space: SentencePiece adds it itself, and byte-level BPE receives it as input.
"""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.ragged import from_binary, row_offsets, row_sums, to_binary
from tickloom.llm.token_counts import byte_symbols
from tickloom.llm.tokenizing import TOKEN_TYPE, tokenizer_path
from tickloom.llm.words import bytes_isin

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_TEXTS_PER_CALL = 1024


class Speller(ABC):
    """Wraps a serialized tokenizer. The backend is loaded lazily so that instances can be broadcast."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @staticmethod
    def load(file: str) -> "Speller":
        """Load a ``.json`` file as ``tokenizers`` byte-level BPE, or any other file as a SentencePiece model."""
        encoder_cls = (
            _ByteLevelEncoder if file.endswith(".json") else _SentencePieceEncoder
        )
        return encoder_cls(tokenizer_path(file).read_bytes())

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def word_by_word(self) -> bool:
        """Whether a text can be split at its ``word_starts`` and each segment encoded independently."""

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Return the backend's token ids for texts with a leading space, treating special tokens as plain text."""

    @cached_property
    def widths(self) -> np.ndarray:
        return from_binary(self.spellings)[1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, or empty bytes if they do not round-trip to the original text."""
        id_chunks, sizes = [np.empty(0, TOKEN_TYPE)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encoded = self._ids(
                texts.slice(start, _TEXTS_PER_CALL)
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), TOKEN_TYPE))
            sizes += map(len, encoded)
        ids = np.concatenate(id_chunks)
        sizes = np.array(sizes, np.int64)
        data, widths = from_binary(self.spellings.take(ids))
        is_lossless = pc.equal(
            to_binary(data, row_sums(widths, sizes)), texts.cast(pa.large_binary())
        )
        return pc.if_else(is_lossless, to_binary(ids, sizes).cast(pa.binary()), b"")


class _ByteLevelEncoder(Speller):
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        byte_map = {symbol: bytes([byte]) for byte, symbol in enumerate(byte_symbols())}
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        return pa.array(
            b"".join(byte_map.get(symbol) or symbol.encode() for symbol in token or "")
            for token in tokens
        )

    @cached_property
    def word_by_word(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and all(token.special for token in added)
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceEncoder(Speller):
    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def spellings(self) -> pa.Array:
        pieces = enumerate(map(self._model.id_to_piece, range(len(self._model))))
        return pa.array(
            (
                bytes([int(piece[1:-1], 16)])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        )

    @cached_property
    def word_by_word(self) -> bool:
        return not any(
            b" " in token_bytes.lstrip(b" ")
            for token_bytes in self.spellings.to_pylist()
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def word_starts(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of text starts and of spaces not preceded by a space or followed by possible whitespace."""
    is_space = data == ord(" ")
    is_start = np.zeros(len(data), bool)
    is_start[1:-1] = (
        is_space[1:-1] & ~is_space[:-2] & ~bytes_isin(data[2:], _WHITESPACE_LEAD_BYTES)
    )
    is_start[row_offsets(sizes)[:-1]] = True
    return np.flatnonzero(is_start)
