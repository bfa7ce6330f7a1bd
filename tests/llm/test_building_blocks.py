import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import edge_case_texts, words_of
from tickloom.llm import frames
from tickloom.llm.ragged import from_varints, to_varints
from tickloom.llm.tasks import iter_chunks
from tickloom.llm.words import split_words, word_keys


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=6),
        max_size=6,
    )
)
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    sizes = np.array([len(row) for row in rows], np.int64)
    decoded, decoded_sizes = from_varints(to_varints(values, sizes))
    assert (decoded.tolist(), decoded_sizes.tolist()) == (
        values.tolist(),
        sizes.tolist(),
    )


@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_split_words_matches_regex_on_sliced_batch(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [words_of(text, lower=False) for text in texts]
    assert words.per_text.tolist() == [len(text_words) for text_words in expected]
    assert [
        word.decode() for word in words.distinct.take(words.codes).to_pylist()
    ] == sum(expected, [])


@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_word_keys_are_consistent_and_collision_free(texts):
    # Synthetic words that differ only in one byte, in trailing zero bytes or in the order of their 8-byte blocks.
    similar_words = [
        "a" * before + char + "a" * after
        for before in range(18)
        for after in range(10)
        for char in "ab\0"
    ]
    similar_words += ["\0" * size for size in range(1, 18)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    for batch in (texts, [*texts, " ".join(similar_words), *similar_words, *texts]):
        keys, word_counts = word_keys(pa.array(["cut off", *batch], pa.string())[1:])
        expected = [words_of(text, lower=False) for text in batch]
        assert word_counts.tolist() == [len(text_words) for text_words in expected]
        words = [word for text_words in expected for word in text_words]
        assert (
            len(set(zip(words, keys, strict=True)))
            == len(set(words))
            == len(set(keys) - {0})
        )


def test_iter_chunks_splits_by_byte_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["a" * size for size in (4, 4, 4, 50, 0, 1)]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch[:0]], "text", 10)] == [
        3,
        1,
        2,
    ]


def test_skew_join_matches_left_join_and_distributes_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE WHEN id < 3000 THEN 2 WHEN id < 5000 THEN 3 WHEN id < 7000 THEN NULL WHEN id < 7200 THEN 4 ELSE id END"
    skewed_df = session.range(8000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = session.range(0, 8000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = frames.skew_join(skewed_df, lookup_df, "key", F.col("id"))
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1500


def test_row_numbers_follow_sort_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = frames.numbered(session.range(500), [F.desc("id")], "number")
    assert_rows(
        numbered_df, [(499 - row_number, row_number) for row_number in range(500)]
    )
