import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    edge_case_texts,
)
from tickloom.llm import tokenizing
from tickloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
    report_packing,
)
from tickloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, sequence_layout
from tickloom.llm.tokenizing import (
    TOKEN_TYPE,
    TextEncoder,
    tokenize_and_split,
    read_tokenizer,
)

PIECES_SCHEMA = "doc_id bigint, piece bigint, length bigint"


@cache
def library_and_encoder(tokenizer_file):
    return Tokenizer.from_str(read_tokenizer(tokenizer_file)), TextEncoder(
        read_tokenizer(tokenizer_file)
    )


def reference_pieces(rows, max_length):
    for doc_id, text in rows:
        ids = library_and_encoder(PACKING_TOKENIZER)[0].encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), np.array(
                piece_tokens, TOKEN_TYPE
            ).tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, rest = lengths[0], lengths[1:]
    candidate_bins = (i for i, load in enumerate(loads) if load + first <= capacity)
    options = [(*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in candidate_bins]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*loads, first)]
    )


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_token_ids_match_reference_tokenizer_under_word_cache_eviction(file, texts):
    tokenizer, encoder = library_and_encoder(file)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "CACHE_BYTES", 2000)
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    "odd_word", ["plain", "\xa0", "\x01", "a\x01b", "\u0301", "<|endoftext|>", "ΟΔΟΣ"]
)
def test_batch_encoding_preserves_per_word_token_ids(odd_word):
    tokenizer, _ = library_and_encoder(PACKING_TOKENIZER)
    texts = [
        f"{generate_text(seed, 150)} {odd_word} {generate_text(-seed, 70)}"
        for seed in range(1, 12)
    ]
    ids, sizes = TextEncoder(read_tokenizer(PACKING_TOKENIZER)).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 24), min_size=1, max_size=8), st.sampled_from([24, 25]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    assert (
        bound
        <= optimal_bin_count(sorted(lengths, reverse=True), capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([35]), np.array([100]), 100) == 50
    assert lower_bound(np.array([45, 60]), np.array([10, 10]), 100) == 15
    assert best_fit_decreasing(np.array([1, 4, 8, 5]), 10).tolist() == [1, 1, 0, 1]


def test_exchanging_pieces_between_pools_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = table(
        spark, PIECES_SCHEMA, [(n, 0, rng.randint(20, 55)) for n in range(3000)]
    )
    baseline_df = pack_pieces(pieces_df, 100, pieces_per_pool=40, max_exchanges=0)
    exchanged_df = pack_pieces(pieces_df, 100, pieces_per_pool=40)
    assert_rows(exchanged_df.select(pieces_df.columns), pieces_df)
    n_sequences = len(validate_sequences(exchanged_df.collect(), 100))
    report = report_packing(baseline_df, 100)
    assert report.lower_bound <= n_sequences < report.n_sequences


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, edge_case_rows()), PACKING_TOKENIZER, 512, 0
        ),
        512,
    )
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        reference_pieces(edge_case_rows(), 512),
    )
    sequences = validate_sequences(packed_df.collect(), 512)
    assembled = {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: (b"".join(row.ids for row in rows), [row.doc_id for row in rows])
        for sequence_id, rows in sequences.items()
    }


def test_duplicate_keys_are_distributed_across_pools(spark):
    duplicate_rows = [(None, 0, 5, "x", "y")] * 200
    pieces_df = table(
        spark,
        f"{PIECES_SCHEMA}, offset string, row string",
        [*duplicate_rows, (1, 0, None, "x", "y")],
    )
    rows = pack_pieces(pieces_df, 10, pieces_per_pool=50).collect()
    assert len(rows) == 201 and {(row.row, row.gap) for row in rows} == {("y", 0)}
    assert len({sequence_id >> 32 for sequence_id in validate_sequences(rows, 10)}) == 5


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), PACKING_TOKENIZER, 8, 0), 8
        ).count()
        == 0
    )
    with pytest.raises(PythonException, match="0 to 8 tokens"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, 9)]), 8)


def test_query_packs_all_pieces_with_minimal_padding(spark, sample_dir):
    rows = sequence_layout(spark, sample_dir).collect()
    pieces = reference_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        len(validate_sequences(rows, 2048))
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )
