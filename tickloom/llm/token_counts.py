"""Count byte-level BPE tokens, vectorizing the merges over all pre-tokens of a batch with ragged NumPy arrays."""

import json
import re
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.frames import select_utf8_texts
from tickloom.llm.ragged import (
    find_sorted,
    from_binary,
    row_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    to_binary,
)
from tickloom.llm.tasks import Columns, map_chunks
from tickloom.llm.tokenizing import read_tokenizer

_UNSEEN, _LETTER, _NUMBER, _WHITE, _OTHER = range(5)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
_char_class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each document, matching ``tokenizers`` counts for the given file.

    No BOS or EOS tokens are added, and a special token inside a text counts as one token. Null and empty texts have
    zero tokens. Rows are counted independently, regardless of id, and no shuffle is needed. Long texts are counted in
    full. An unbroken run of letters is one pre-token, whose cost scales with its length times its distinct merges.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(read_tokenizer(tokenizer_file))
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_chunks(
        select_utf8_texts(docs, id_col, text_col),
        partial(_count_chunk, counter),
        schema,
    )


def _count_chunk(counter: Broadcast, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"]
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": pc.binary_length(texts),
        "n_tokens": counter.value.count(texts),
    }


class TokenCounter:
    """The merge table of a plain byte-level BPE tokenizer, as sorted arrays."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in byte_symbols()], np.int32
        )
        self._byte_pair_ranks = self._rank(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._specials:
            return self._count_plain(texts)
        segments = pc.split_pattern_regex(texts, self._specials)
        n_segments = segments.value_lengths().to_numpy()
        return (
            row_sums(self._count_plain(segments.flatten()), n_segments) + n_segments - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, sizes = from_binary(texts)
        text_offsets = row_offsets(sizes)
        starts = pre_token_starts(data, text_offsets)
        pre_tokens = to_binary(
            data, np.diff(starts, append=len(data))
        ).dictionary_encode()
        token_counts = self._merge(*from_binary(pre_tokens.dictionary))
        return row_sums(
            token_counts[pre_tokens.indices.to_numpy()],
            np.diff(np.searchsorted(starts, text_offsets)),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            find_sorted(self._pairs, left.astype(np.int64) << 32 | right)
        ]

    def _merge(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each byte sequence's token count after BPE. Each iteration merges every sequence's lowest-rank pair."""
        symbols = self._byte_ids[data]
        ranks = self._byte_pair_ranks[data.astype(np.intp) << 8 | np.roll(data, -1)]
        token_counts = sizes.copy()
        active = np.arange(len(sizes))
        while len(active):
            offsets = row_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            pair_starts = np.flatnonzero(
                ranks == np.repeat(np.where(can_merge, min_ranks, -1), sizes)
            )
            # Where a pair overlaps itself, as in "aaa", merge every other occurrence, starting from the left.
            _, run_sizes = find_runs(pair_starts - np.arange(len(pair_starts)))
            pair_starts = pair_starts[concat_ranges(0, run_sizes) & 1 == 0]
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = -1

            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[pair_starts + 1] = False
            sizes = row_sums(keep_mask, sizes)[can_merge]
            active = active[can_merge]
            symbols, ranks, token_counts[active] = (
                symbols[keep_mask],
                ranks[keep_mask],
                sizes,
            )
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
        return token_counts


def pre_token_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in the UTF-8 texts that start at ``text_offsets``.

    A pre-token is a contraction; a run of letters, of numbers or of other symbols, with an optional leading space; or
    a run of whitespace, whose last character is split off if text follows.
    """
    byte_offsets = np.flatnonzero(data >> 6 != 0b10)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    # Pad both arrays so that the contraction lookahead stays in bounds at the end of the input.
    is_text_boundary = np.zeros(len(code_points) + 3, bool)
    padded = np.pad(code_points, (0, 3))
    is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
    is_start = is_text_boundary.copy()
    is_start[1 : max(len(code_points), 1)] |= char_classes[1:] != char_classes[:-1]

    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & (char_classes[1:] != _WHITE)
    )
    last_whitespace = last_whitespace[~is_text_boundary[last_whitespace + 1]]
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((padded == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == ord(letter))
                & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return byte_offsets[is_start[: len(code_points)]]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each character's class, querying ``tokenizers`` once per character to avoid Unicode version mismatches."""
    char_classes = _char_class_cache[code_points]
    if char_classes.all():
        return char_classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _WHITE: "\t"}
    for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
        _char_class_cache[code_point] = next(
            (
                char_class
                for char_class, text in examples.items()
                if len(split(text + chr(code_point))) == 1
            ),
            _OTHER,
        )
    return _char_class_cache[code_points]


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Token counting needs a plain byte-level BPE tokenizer.")
