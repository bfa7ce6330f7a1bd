"""Build a corpus vocabulary with ids assigned by descending frequency, and encode texts as token ids.

A text's tokens are its words, with A-Z lowercased, followed by one end token. A token is identified by a 64-bit hash.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import select_id_and_text, skew_join, numbered, materialize
from tickloom.llm.ragged import (
    find_sorted,
    from_varints,
    row_offsets,
    approximate_argsort,
    row_sums,
    find_runs,
    to_list,
    to_varints,
)
from tickloom.llm.tasks import BATCH_BYTES, Columns, map_chunks
from tickloom.llm.words import word_keys
from tickloom.runtime import temporary_snapshots

# The most frequent tokens are broadcast, at 16 bytes each. All other token ids are looked up with a join.
BROADCAST_TOKENS = 1_000_000
# The end token is the empty word, which never occurs in a text and has no bytes to hash.
_END = 0
_TABULATED_TOKENS = 2**17
# Larger chunks have a smaller fraction of distinct words to look up or shuffle.
_CHUNK_BYTES = BATCH_BYTES


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded token counts, indexed by token id.

    N tokens have fewer than sqrt(2N) distinct counts, so this is small enough to broadcast for any corpus. The last
    run is the id shared by all unknown tokens, with count 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def unknown_id(self) -> int:
        """The id of out-of-vocabulary tokens, which equals the vocabulary size."""
        return int(self.first_ids[-1])

    @cached_property
    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._tabulated.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(self._tabulated))
        counts[rare_idx] = self._searched(ids[rare_idx])
        return counts

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    @cached_property
    def _tabulated(self) -> np.ndarray:
        return self._searched(np.arange(_TABULATED_TOKENS))


@dataclass(frozen=True)
class Vocabulary:
    """A DataFrame of ``token, count, id``, with its ``TokenFrequencies``."""

    tokens: DataFrame
    frequencies: TokenFrequencies

    @classmethod
    def count(
        cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> "Vocabulary":
        """Build a vocabulary by counting the tokens in all rows. A null or empty text counts as one end token."""
        texts = select_id_and_text(docs, id_col, text_col).select("text")
        partial_counts = map_chunks(
            texts, _count_tokens, "token long, count long", max_bytes=_CHUNK_BYTES
        )
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        return cls.of(numbered(counts, [F.desc("count"), "token"], "id"))

    @classmethod
    def of(cls, tokens: DataFrame) -> "Vocabulary":
        end_id = F.max(F.when(F.col("token") == _END, F.col("id")).otherwise(0))
        runs = sorted(
            tokens.groupBy("count").agg(F.count("*"), end_id).collect(), reverse=True
        )
        counts, run_lengths, end_ids = np.array(runs, np.int64).reshape(-1, 3).T
        return cls(
            tokens,
            TokenFrequencies(
                row_offsets(run_lengths),
                np.append(counts, 0),
                int(end_ids.max(initial=0)),
            ),
        )

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, a unique ``row`` number, and the text's token ``ids`` as variable-length integers."""
        frequent_vocab = (
            self.tokens.filter(F.col("id") < BROADCAST_TOKENS)
            .select("token", "id")
            .toArrow()
            .sort_by("token")
        )
        frequent_vocab = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent_vocab.columns]
        )
        texts = select_id_and_text(docs, id_col, text_col)
        with temporary_snapshots() as keep:
            schema = "doc_id long, ids binary, rare array<long>"
            partially_encoded = map_chunks(
                texts,
                partial(_encode_frequent_tokens, frequent_vocab),
                schema,
                max_bytes=_CHUNK_BYTES,
            )
            partially_encoded = materialize(
                partially_encoded.withColumn("row", F.monotonically_increasing_id())
            )
            rare_tokens = partially_encoded.select(
                "row", F.posexplode("rare").alias("nth", "token")
            )
            # A rare or out-of-vocabulary token may still be frequent in these texts and skew the join.
            rare_vocab = self.tokens.filter(F.col("id") >= BROADCAST_TOKENS).select(
                "token", "id"
            )
            rare_tokens = skew_join(
                rare_tokens, rare_vocab, "token", F.struct("row", "nth")
            )
            position_and_id = F.struct(
                "nth", F.coalesce("id", F.lit(self.frequencies.unknown_id)).alias("id")
            )
            rare_tokens = rare_tokens.groupBy("row").agg(
                F.sort_array(F.collect_list(position_and_id)).id.alias("rare")
            )
            joined = partially_encoded.drop("rare").join(rare_tokens, "row", "left")
            return keep(
                materialize(
                    map_chunks(
                        joined,
                        _fill_rare_token_ids,
                        "doc_id long, row long, ids binary",
                        "ids",
                    )
                )
            )


def _extract_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in text order and the token count per text."""
    word_hashes, words_per_text = word_keys(pc.ascii_lower(chunk["text"]))
    return np.insert(word_hashes, np.cumsum(words_per_text), _END), words_per_text + 1


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    tokens = np.sort(_extract_tokens(chunk)[0])
    run_starts, counts = find_runs(tokens)
    return {"token": tokens[run_starts], "count": counts}


def _encode_frequent_tokens(
    frequent_vocab: Broadcast, chunk: pa.RecordBatch
) -> Columns:
    """Encode frequent tokens as ``id + 1``. Other tokens get the placeholder 0, and their hashes go in ``rare``."""
    known_tokens, known_ids = frequent_vocab.value
    tokens, sizes = _extract_tokens(chunk)
    ids = np.empty(len(tokens), np.int32)
    order = approximate_argsort(tokens.view(np.uint64))
    ordered = tokens.take(order)
    run_starts, run_lengths = find_runs(ordered)
    ids[order] = np.repeat(
        np.append(known_ids, -1)[find_sorted(known_tokens, ordered[run_starts])] + 1,
        run_lengths,
    )
    rare_tokens = to_list(tokens[ids == 0], row_sums(ids == 0, sizes))
    return {
        "doc_id": chunk["doc_id"],
        "ids": to_varints(ids, sizes),
        "rare": rare_tokens,
    }


def _fill_rare_token_ids(chunk: pa.RecordBatch) -> Columns:
    ids, sizes = from_varints(chunk["ids"])
    ids -= 1
    ids[ids < 0] = chunk["rare"].flatten().to_numpy()
    return {
        "doc_id": chunk["doc_id"],
        "row": chunk["row"],
        "ids": to_varints(ids, sizes),
    }
