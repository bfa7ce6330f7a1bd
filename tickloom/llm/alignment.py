"""Align two tokenizations of each document by byte offset.

Use this to transfer token-level labels, masks or logits between model vocabularies. A *link* is a pair of tokens from A
and B whose byte spans overlap. A *cut* is a token boundary shared by both tokenizations. A *group* consists of the
tokens between consecutive cuts: the shortest token sequences that cover the same bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm.frames import select_utf8_texts
from tickloom.llm.link_counts import merge_id_pairs, pack_id_pairs
from tickloom.llm.lockstep import A_ENDS, B_ENDS, CUT, merge_in_lockstep
from tickloom.llm.ragged import from_binary, row_offsets, row_sums, to_binary, to_list
from tickloom.llm.spelling import Speller, word_starts
from tickloom.llm.tasks import Columns, iter_chunks, map_batches
from tickloom.llm.tokenizing import TOKEN_TYPE
from tickloom.llm.words import WordCache

OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "cuts": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "binary",
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long"),
}
# Approximate size limit of each Python worker's cache of words and their token IDs.
CACHE_BYTES = 32 * 1024**2
# Approximate number of bytes aligned at a time: several short texts, or one piece of a long text.
PIECE_BYTES = 1024**2


def align_tokens(
    docs_df: DataFrame,
    a_file: str,
    b_file: str,
    outputs: Sequence[str] = ("a_ids", "b_ids", "links", "cuts"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the requested ``OUTPUT_TYPES`` columns for each row, without a shuffle.

    Each tokenizer is loaded from a ``Speller`` file and encodes the text with a prefix space and no special tokens.
    Only the requested outputs are computed:

    * ``a_ids``, ``b_ids``: token IDs.
    * ``links``: positions of each pair of overlapping tokens.
    * ``cuts``: cumulative token counts for A and B at the end of each group.
    * ``groups``: token IDs serialized as a string, e.g. ``5,7|9;3|1,2`` for two groups.
    * ``id_pairs``: counts of linked token ID pairs, packed for ``tickloom.llm.link_counts``.
    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.

    Text that is null, empty or not encoded losslessly by both tokenizers yields no tokens. All other text is aligned
    without truncation. Very long text is processed in pieces, split at word boundaries that preserve the tokenization,
    so it needs little more memory than its outputs. Rows are processed independently, regardless of ID.
    """
    aligner = docs_df.sparkSession.sparkContext.broadcast(
        Aligner(Speller.load(a_file), Speller.load(b_file))
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    batch_fn = partial(_align_batches, aligner, outputs, PIECE_BYTES)
    return map_batches(select_utf8_texts(docs_df, id_col, text_col), batch_fn, schema)


def _align_batches(
    aligner: Broadcast,
    outputs: Sequence[str],
    piece_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", piece_bytes):
        # Only the last text in a chunk can exceed piece_bytes.
        pieces = aligner.value.cut(chunk["text"][-1].as_buffer(), piece_bytes)
        unsplit_docs = chunk if len(pieces) == 1 else chunk[:-1]
        yield {
            "doc_id": unsplit_docs["doc_id"],
            **aligner.value.align(unsplit_docs["text"]).columns(outputs),
        }
        if len(pieces) > 1:
            yield {
                "doc_id": chunk["doc_id"][-1:],
                **aligner.value.align_pieces(pieces, outputs),
            }


class Tokens(NamedTuple):
    """A tokenized batch: flattened token IDs, token count per text and vocabulary size."""

    ids: np.ndarray
    sizes: np.ndarray
    n_known: int


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch and their ``merge_in_lockstep`` result, with a property per ``OUTPUT_TYPES`` key.

    Token positions are offset by ``before``, the token counts for A and B in earlier pieces of the same text.
    """

    a: Tokens
    b: Tokens
    steps: np.ndarray
    before: tuple[int, int] = (0, 0)

    def columns(self, outputs: Sequence[str]) -> Columns:
        return {name: getattr(self, name) for name in outputs}

    @property
    def n_a(self) -> np.ndarray:
        return self.a.sizes

    @property
    def n_b(self) -> np.ndarray:
        return self.b.sizes

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_ends[0].searchsorted(row_offsets(self.n_a), "right"))

    @cached_property
    def n_links(self) -> np.ndarray:
        return self.n_a + self.n_b - self.n_groups

    @property
    def a_ids(self) -> pa.Array:
        return to_list(self.a.ids, self.n_a)

    @property
    def b_ids(self) -> pa.Array:
        return to_list(self.b.ids, self.n_b)

    @property
    def links(self) -> pa.Array:
        return self._per_text(self._linked, self.n_links)

    @property
    def cuts(self) -> pa.Array:
        return self._per_text(self._group_ends, self.n_groups)

    @property
    def id_pairs(self) -> pa.Array:
        a, b = self._linked
        return pack_id_pairs(self.a.ids.take(a), self.b.ids.take(b), self.n_links)

    @property
    def groups(self) -> pa.Array:
        a_ends, b_ends = self._group_ends
        a_codes = self.a.ids * len(_SEPARATORS)
        b_codes = self.b.ids * len(_SEPARATORS)
        a_codes[a_ends - 1] += _SEPARATORS.index("|")
        b_codes[b_ends - 1] += _SEPARATORS.index(";")
        b_codes[np.cumsum(self.n_b)[self.n_b > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        # The output switches to B after each group's last A token, and back to A after its last B token.
        switch_mask = np.zeros(len(a_codes) + len(b_codes) + 1, bool)
        switch_mask[a_ends + b_ends] = switch_mask[
            a_ends + np.append(0, b_ends)[:-1]
        ] = True
        b_mask = np.logical_xor.accumulate(switch_mask[:-1])
        codes = np.empty(len(b_mask), TOKEN_TYPE)
        codes[np.flatnonzero(~b_mask)], codes[np.flatnonzero(b_mask)] = a_codes, b_codes
        data, byte_lengths = from_binary(
            _build_id_strings(max(self.a.n_known, self.b.n_known)).take(codes)
        )
        return to_binary(data, row_sums(byte_lengths, self.n_a + self.n_b))

    @cached_property
    def _linked(self) -> list[np.ndarray]:
        """Batch-relative positions of the A and B tokens in each link."""
        return [
            row_offsets(self.steps & end_flag > 0)[:-1] for end_flag in (A_ENDS, B_ENDS)
        ]

    @cached_property
    def _group_ends(self) -> list[np.ndarray]:
        cut_indices = np.flatnonzero(self.steps == CUT)
        return [positions.take(cut_indices) + 1 for positions in self._linked]

    def _per_text(
        self, batch_positions: list[np.ndarray], sizes: np.ndarray
    ) -> pa.Array:
        sides = zip((self.a, self.b), self.before)
        offsets = (
            np.repeat(row_offsets(tokens.sizes)[:-1] - piece_offset, sizes)
            for tokens, piece_offset in sides
        )
        return to_list(
            pa.StructArray.from_arrays(
                list(map(np.subtract, batch_positions, offsets)), ["a", "b"]
            ),
            sizes,
        )


# Delimiters that can follow a token ID in the ``groups`` output.
_SEPARATORS = (",", "|", ";", "")


@cache
def _build_id_strings(vocab_size: int) -> pa.Array:
    return pa.array(
        (f"{token_id}{sep}" for token_id in range(vocab_size) for sep in _SEPARATORS),
        pa.large_binary(),
    )


def _concat_output(
    name: str, parts: list[pa.Array | np.ndarray]
) -> pa.Array | np.ndarray:
    """Merge the per-piece values of an ``OUTPUT_TYPES`` column into one value for the whole text."""
    if OUTPUT_TYPES[name] == "long":
        return sum(parts)
    if name == "groups":
        return pa.array(
            [b";".join(part[0].as_buffer() for part in parts)], pa.large_binary()
        )
    if name == "id_pairs":
        return merge_id_pairs(pa.concat_arrays(parts))
    items = pa.concat_arrays([part.flatten() for part in parts])
    return to_list(items, np.array([len(items)]))


class Aligner:
    """Aligns batches of texts, encoding each distinct word only once when both tokenizers support it."""

    def __init__(self, a: Speller, b: Speller):
        self._spellers = a, b
        self._cache = WordCache(CACHE_BYTES)

    def align(self, texts: pa.Array) -> Alignment:
        a, b = encodings = self._encode(texts)
        ends = (
            np.cumsum(tokenizer.widths.take(tokens.ids))
            for tokenizer, tokens in zip(self._spellers, encodings)
        )
        return Alignment(a, b, merge_in_lockstep(*ends, a.sizes))

    def cut(self, text: pa.Buffer | bytes, piece_bytes: int) -> list[np.ndarray]:
        """Split text into pieces of about ``piece_bytes``, dropping the separating spaces that ``align`` adds back."""
        data = np.frombuffer(text, np.uint8)
        if len(data) <= piece_bytes or not self._in_words:
            return [data]
        boundaries = word_starts(data, np.array([len(data)]))
        boundaries = boundaries[np.flatnonzero(np.diff(boundaries // piece_bytes)) + 1]
        return [
            data[start:end]
            for start, end in zip([0, *boundaries + 1], [*boundaries, len(data)])
        ]

    def align_pieces(
        self, pieces: Sequence[np.ndarray], outputs: Sequence[str]
    ) -> Columns:
        """Align and merge the pieces from ``cut`` into one row. The alignment is empty if any piece has no tokens."""
        parts, n_a, n_b = [], 0, 0
        for piece in pieces:
            alignment = replace(
                self.align(pa.array([piece.tobytes()])), before=(n_a, n_b)
            )
            if not len(alignment.a.ids):
                return alignment.columns(outputs)
            parts.append(alignment.columns(outputs))
            n_a = n_a + len(alignment.a.ids)
            n_b = n_b + len(alignment.b.ids)
        return {
            name: _concat_output(name, [part[name] for part in parts])
            for name in outputs
        }

    @property
    def _in_words(self) -> bool:
        return all(tokenizer.word_by_word for tokenizer in self._spellers)

    def _encode(self, texts: pa.Array) -> list[Tokens]:
        data, sizes = from_binary(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        )
        starts = word_starts(data, sizes) if self._in_words else row_offsets(sizes)[:-1]
        words = to_binary(data, np.diff(starts, append=len(data))).dictionary_encode()
        word_encodings = self._cache.get(
            words.dictionary.cast(pa.binary()), self._encode_words
        ).flatten()

        word_indices, word_counts = words.indices.to_numpy(), np.diff(
            starts.searchsorted(row_offsets(sizes))
        )
        is_unencodable = np.logical_or(
            *(pc.binary_length(encoding).to_numpy() == 0 for encoding in word_encodings)
        )
        is_alignable = (sizes > 1) & (
            row_sums(is_unencodable[word_indices], word_counts) == 0
        )
        word_indices, word_counts = (
            word_indices[np.repeat(is_alignable, word_counts)],
            word_counts * is_alignable,
        )
        encoded = (
            from_binary(encoding.take(word_indices), TOKEN_TYPE)
            for encoding in word_encodings
        )
        return [
            Tokens(ids, row_sums(tokens_per_word, word_counts), len(tokenizer.widths))
            for tokenizer, (ids, tokens_per_word) in zip(self._spellers, encoded)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [tokenizer.encode(words) for tokenizer in self._spellers], ["a", "b"]
        )
