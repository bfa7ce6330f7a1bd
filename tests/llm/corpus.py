"""Small corpora for tests. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import assert_rows
from tickloom.llm import queries
from tickloom.llm.definitions import get_reference_sql

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "row_key kept score host node spans words ids row length count offset shard group size hash".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Texts built from the fragments on which tokenizers and word splitters are most likely to disagree.
edge_case_texts = st.lists(
    st.sampled_from(
        [" ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", " "]
        + ["'", "'s", "'ll", "'RE", "a", "aa", ",", ":-)"]
        + [
            "s",
            "re",
            "The",
            "Σ",
            "İ",
            "é",
            "e\u0301",
            "雲",
            "😀",
            "1",
            "٣",
            ".",
            "!!",
            "\x00",
            "<|endoftext|>",
            "<|end",
        ]
    )
    | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):03}" for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, short and very long texts, null and negative IDs, and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "ÄB äb\u00a0c 雲 😀 AB ab"),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 70)),
        (8, generate_text(9, 70)),
        (None, generate_text(10, 90)),
        (None, None),
        (-(2**63), generate_text(11, 55)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns whose names collide with operator columns."""
    return (
        table(spark, schema, rows)
        .coalesce(3)
        .withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})
    )


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_same_documents(
    filtered_df: DataFrame, input_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter returned the expected IDs and texts and left all other columns unchanged."""
    assert filtered_df.dtypes == input_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", *CONFLICTING_COLUMNS),
        [(*row, *(f"own {n}" for n in CONFLICTING_COLUMNS)) for row in expected],
    )


def assert_query_matches_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    connection = duckdb.connect()
    for view in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
    result = getattr(queries, name)(spark, data_dir)
    expected = connection.sql(get_reference_sql(name))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
