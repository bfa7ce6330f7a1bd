"""Test token alignment against a reference that runs both tokenizers on full texts and finds overlaps byte by byte."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    edge_case_texts,
)
from tickloom.llm import alignment, link_counts, lockstep, queries
from tickloom.llm.alignment import OUTPUT_TYPES, Aligner, align_tokens
from tickloom.llm.link_counts import count_id_pairs, score_links
from tickloom.llm.spelling import Speller
from tickloom.llm.tokenizing import tokenizer_path

TOKENIZER_FILES = queries.ALIGNED_TOKENIZERS
OUTPUT_COLUMNS = ("a_ids", "b_ids", "links", "cuts", "groups")
ROWS = [
    *edge_case_rows(),
    (20, "a ▁ b"),
    (21, "<s>one<|endoftext|></s> <0x41>"),
    (22, " "),
    (23, "x" * 3000),
]


@cache
def libraries():
    byte_level = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILES[0])))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=str(tokenizer_path(TOKENIZER_FILES[1]))
    )


@cache
def aligner():
    return Aligner(*map(Speller.load, TOKENIZER_FILES))


def plain_alignment(text):
    byte_level, sp_model = libraries()
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = sp_model.encode(text or "")
    b_token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, map(sp_model.id_to_piece, b))
    ]
    if b"".join(b_token_bytes) != f" {text}".encode():
        return [], [], [], [], ""
    # A byte-level token has one character per byte.
    sides = a.tokens, b_token_bytes
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token] for side in sides
    )
    a_ends, b_ends = (
        {end: index + 1 for index, end in enumerate(accumulate(map(len, side)))}
        for side in sides
    )
    ids = (a.ids, b)
    cuts = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
    groups = (
        "|".join(
            ",".join(map(str, side[start:end]))
            for side, start, end in zip(ids, starts, ends)
        )
        for starts, ends in pairwise([(0, 0), *cuts])
    )
    return *ids, sorted(set(zip(*byte_to_token))), cuts, ";".join(groups)


def reference_agreement(rows):
    alignments = [plain_alignment(text) for _, text in rows]
    pairs_per_doc = [
        [(a[i], b[j]) for i, j in links] for a, b, links, _, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a, b, _, cuts, groups), pairs in zip(
        rows, alignments, pairs_per_doc
    ):
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            map(counts.get, pairs)
        )
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        yield doc_id, len(a), len(b), len(cuts), len(pairs), *scores, digest


def as_rows(aligned):
    a_ids, b_ids, links, cuts, groups = (
        getattr(aligned, name).to_pylist() for name in OUTPUT_COLUMNS
    )
    links, cuts = (
        [[(pair["a"], pair["b"]) for pair in row] for row in column]
        for column in (links, cuts)
    )
    return list(zip(a_ids, b_ids, links, cuts, map(bytes.decode, groups)))


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_texts, max_size=4), st.integers(1, 9))
def test_batch_alignment_matches_per_text_reference(texts, chunk_tokens):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lockstep, "STRETCH_TOKENS", chunk_tokens)
        assert as_rows(aligner().align(pa.array(texts, pa.string()))) == list(
            map(plain_alignment, texts)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_texts, max_size=5).map(" a ".join), st.integers(1, 30))
def test_chunked_alignment_matches_full_text_alignment(text, piece_bytes):
    pieces = aligner().cut(text.encode(), piece_bytes)
    assert b" ".join(pieces) == text.encode()
    expected = aligner().align(pa.array([text])).columns(OUTPUT_TYPES)
    assert (
        pa.table(aligner().align_pieces(pieces, OUTPUT_TYPES)).to_pylist()
        == pa.table(expected).to_pylist()
    )


def test_aligns_chunked_long_texts_mixed_with_short_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_BYTES", 1000)
    long_text = generate_text(1, 2000, vocabulary=90)
    assert len(aligner().cut(long_text.encode(), 1000)) >= 10
    rows = [(30, long_text), *ROWS, (31, f"{long_text} ▁ {long_text}"), (32, long_text)]
    aligned_df = align_tokens(
        documents(spark, rows), *TOKENIZER_FILES, [*OUTPUT_COLUMNS, "id_pairs"]
    )
    assert [row[:-1] for row in aligned_df.collect()] == [
        (doc_id, *plain_alignment(text)) for doc_id, text in rows
    ]
    assert_rows(
        score_links(aligned_df.drop(*OUTPUT_COLUMNS)),
        [(row[0], *row[5:7]) for row in reference_agreement(rows)],
    )


def test_cache_eviction_and_full_text_encoding_preserve_tokens(monkeypatch):
    monkeypatch.setattr(alignment, "CACHE_BYTES", 500)
    a, b = map(Speller.load, TOKENIZER_FILES)
    small_cache_aligner = Aligner(a, b)
    for seed in range(4):
        b.word_by_word = seed < 3
        text = generate_text(seed, 200, vocabulary=90)
        assert as_rows(small_cache_aligner.align(pa.array([text]))) == [
            plain_alignment(text)
        ]


def test_edge_case_rows_match_reference(spark):
    aligned_rows = align_tokens(
        documents(spark, ROWS), *TOKENIZER_FILES, OUTPUT_COLUMNS
    ).collect()
    assert list(map(tuple, aligned_rows)) == [
        (doc_id, *plain_alignment(text)) for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 150, 10**6])
def test_scores_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(link_counts, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    aligned_df = align_tokens(documents(spark, ROWS), *TOKENIZER_FILES, ["id_pairs"])
    scored_df = score_links(
        aligned_df.withColumns({"row": F.lit("own"), "n_best": F.lit("stale")})
    )
    assert_rows(
        scored_df, [(row[0], "own", *row[5:7]) for row in reference_agreement(ROWS)]
    )


def test_tied_id_pairs_are_all_marked_best(spark):
    a, b, *_ = plain_alignment("100")
    pairs_df = count_id_pairs(
        align_tokens(
            documents(spark, [(1, "100 100"), (1, "100")]),
            *TOKENIZER_FILES,
            ["id_pairs"],
        )
    )
    assert len(a) == 1 and len(b) == 4
    assert_rows(pairs_df, [(a[0], b_id, 2, True) for b_id in set(b)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    scored_df = score_links(
        align_tokens(documents(spark, rows), *TOKENIZER_FILES, ["n_links", "id_pairs"])
    )
    assert_rows(scored_df, [(doc_id, 0, 0, 0) for doc_id, _ in rows])


def test_tokenizer_agreement_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_rows(queries.tokenizer_agreement(spark, data_dir), reference_agreement(rows))
