"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from hashlib import sha256

import pytest

from tests.builders import write_rows
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    assert_same_documents,
    documents,
    generate_text,
    table,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tickloom.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG_TEXT = "a b c d e f g h i j k l"
BENCHMARK = [
    (2, LONG_TEXT),
    (2, LONG_TEXT),
    (10, "Short É!"),
    (9, "short, É"),
    (3, "?!"),
    (4, None),
    (None, "no name"),
]
FILLER = generate_text(0, 50_000)
# Document ID, text, word count, matched spans, matched item IDs, and the text with those spans removed.
CASES = [
    (1, "Yes: A,b c-d e_f\ng h i j. End", 12, [(1, 11)], ["2"], "Yes: End"),
    (2, "a b c d e f g h i x k l", 12, [], [], "a b c d e f g h i x k l"),
    (
        3,
        f"({LONG_TEXT} SHORT É) and short É.",
        17,
        [(0, 14), (15, 17)],
        ["10", "2", "9"],
        "(and ",
    ),
    (4, "short é", 2, [], [], "short é"),
    (5, f"{FILLER} {LONG_TEXT}", 50_012, [(50_000, 50_012)], ["2"], f"{FILLER} "),
    (6, None, 0, [], [], None),
    (6, "", 0, [], [], ""),
    (6, "it has no name", 4, [(2, 4)], [], "it has "),
    (None, "short É", 2, [(0, 2)], ["10", "9"], ""),
    (None, "short É", 2, [(0, 2)], ["10", "9"], ""),
    (None, "clean", 1, [], [], "clean"),
]


@pytest.fixture
def docs(spark):
    return documents(spark, [case[:2] for case in CASES])


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir, "benchmark_overlap")


@pytest.mark.parametrize("as_if_large", [False, True])
def test_reports_match_counts_and_spans(spark, docs, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 2)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOW_BYTES", 0)
    rows = find_contamination(docs, table(spark, BENCHMARK_SCHEMA, BENCHMARK)).collect()
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            item_ids,
            spans,
            bool(spans),
        )
        for doc_id, _, n_words, spans, item_ids, _ in CASES
    ]
    actual = [(*row[:4], list(map(tuple, row.spans)), row.contaminated) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("shortest", [1, 4])
def test_matches_brute_force_for_all_item_lengths(spark, shortest):
    texts = [generate_text(seed, seed, vocabulary=4).split() for seed in range(60)]
    items = [(100 + n, texts[n + 30][-n:]) for n in range(shortest, 14)]
    items += [
        (200 + n, generate_text(-n - 99, n, vocabulary=4).split())
        for n in range(shortest + 1, 14)
    ]
    ngrams = [
        (str(item_id), words[i : i + 10])
        for item_id, words in items
        for i in range(max(len(words) - 9, 1))
    ]

    def build_expected_row(doc_id, words):
        positions = range(len(words))
        matches = [
            (item_id, i, len(ngram))
            for item_id, ngram in ngrams
            for i in positions
            if words[i : i + len(ngram)] == ngram
        ]
        matched_positions = {
            i + offset for _, i, width in matches for offset in range(width)
        }
        return (
            doc_id,
            len(matched_positions),
            sorted({item_id for item_id, _, _ in matches}),
        )

    docs = documents(spark, enumerate(map(" ".join, texts)))
    result_df = find_contamination(
        docs,
        table(
            spark,
            BENCHMARK_SCHEMA,
            [(item_id, " ".join(words)) for item_id, words in items],
        ),
    )
    assert_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        map(build_expected_row, range(len(texts)), texts),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_handles_template_shared_by_many_items_and_documents(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOW_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "_DOCUMENTS_PER_COPY", 40)
    texts = [f"{LONG_TEXT} q7"] * 120 + [f"{LONG_TEXT[6:]} q12", "clean"]
    write_rows(
        tmp_path / "benchmark.parquet",
        BENCHMARK_SCHEMA,
        [(n, f"{LONG_TEXT} q{n}") for n in range(10_000)],
    )
    write_rows(
        tmp_path / "documents.parquet", "doc_id bigint, text string", enumerate(texts)
    )

    def build_expected_row(n_words, n_hit, item_ids):
        return (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )

    expected = [build_expected_row(13, 13, range(10_000))] * 120 + [
        build_expected_row(10, 10, [12]),
        build_expected_row(1, 0, []),
    ]
    assert_rows(
        benchmark_overlap(spark, str(tmp_path)),
        [(doc_id, *row) for doc_id, row in enumerate(expected)],
    )


def test_removes_contaminated_documents_or_spans(spark, docs):
    benchmark_df = table(spark, BENCHMARK_SCHEMA, BENCHMARK)
    assert_same_documents(
        drop_contaminated(docs, benchmark_df),
        docs,
        [case[:2] for case in CASES if not case[3]],
    )
    assert_same_documents(
        cut_contaminated_spans(docs, benchmark_df),
        docs,
        [(case[0], case[-1]) for case in CASES],
    )


def test_empty_tables(spark, docs):
    assert (
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, BENCHMARK)
        ).count()
        == 0
    )
    assert_rows(
        find_contamination(docs, table(spark, BENCHMARK_SCHEMA, [])).select("n_hit"),
        [(0,)] * len(CASES),
    )
