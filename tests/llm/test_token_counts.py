import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_rows,
    edge_case_texts,
)
from tickloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_totals
from tickloom.llm.token_counts import TokenCounter, count_tokens
from tickloom.llm.tokenizing import read_tokenizer


@cache
def library():
    return Tokenizer.from_str(read_tokenizer(COUNTING_TOKENIZER))


@cache
def counter():
    return TokenCounter(read_tokenizer(COUNTING_TOKENIZER))


def n_tokens(text):
    return len(library().encode(text or "", add_special_tokens=False))


def reference_token_counts(rows):
    return [
        (doc_id, len((text or "").encode()), n_tokens(text)) for doc_id, text in rows
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(edge_case_texts, max_size=5))
def test_counts_match_reference_tokenizer(texts):
    assert counter().count(pa.array(texts, pa.string())).tolist() == list(
        map(n_tokens, texts)
    )


def test_handles_overlapping_merge_pairs_and_long_pre_tokens():
    texts = [
        pattern * repeats
        for pattern in ("a", "0", "-", " ", "\n", "ab", "é")
        for repeats in (*range(1, 20), 1001)
    ]
    texts += ["".join(random.Random(0).choices("etaoinshr", k=20_000))]
    texts += ["<|endoftext|>" * 2, "it'", "s'l", "l", " ", "a"]
    assert counter().count(pa.array(texts)).tolist() == list(map(n_tokens, texts))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter(read_tokenizer(PACKING_TOKENIZER))


def test_handles_edge_case_rows_invalid_utf8_and_empty_input(spark):
    assert_rows(
        count_tokens(documents(spark, edge_case_rows()), COUNTING_TOKENIZER),
        reference_token_counts(edge_case_rows()),
    )
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).count() == 0
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert count_tokens(
        invalid_utf8_df, COUNTING_TOKENIZER
    ).first().n_tokens == n_tokens("a\ufffdb")


def test_query_counts_tokens_without_truncation(spark, sample_dir):
    rows = reference_token_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        token_totals(spark, sample_dir), [(*row, row[-1] > 1024) for row in rows]
    )
