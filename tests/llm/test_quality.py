import random
import re
from collections import Counter

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    assert_same_documents,
    documents,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)
from tickloom.llm.quality import BetaPrior, drop_low_quality, evaluate_quality

SCHEMA = "doc_id bigint, text string, source string"
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir, "quality_verdicts")


def test_statistics_match_reference(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\n\nx\nx\r\n \n \nx",
        "<#*> $%&|",
        half_repeated,
        half_repeated[:-5],
    ]
    rows = edge_case_rows() + list(
        enumerate(
            [*texts, *(generate_text(seed, 70, vocabulary=6) for seed in range(20))],
            100,
        )
    )
    quality_df = evaluate_quality(
        documents(spark, [(*row, None) for row in rows], SCHEMA)
    )
    expected = [
        (doc_id, *reference_statistics(text), not reference_statistics(text)[-1])
        for doc_id, text in rows
    ]
    assert_rows(quality_df.select("doc_id", *STATISTICS, "kept"), expected)


def test_drops_hosts_with_many_failures_and_keeps_hosts_with_few(spark):
    host_stats = {f"fair{n}": (30, n % 5) for n in range(30)} | {
        "spam": (40, 36),
        "unlucky": (3, 2),
        None: (20, 19),
    }
    rows = [
        (
            1000 * host_index + n,
            "too short" if n < n_failures else generate_text(n, 60),
            host,
        )
        for host_index, (host, (n_docs, n_failures)) in enumerate(host_stats.items())
        for n in range(n_docs)
    ]
    rows += [
        (None, generate_text(1, 60), "fair0"),
        (None, None, "fair0"),
        rows[-1],
        (rows[-1][0], "short", "fair1"),
    ]
    docs = documents(spark, rows, SCHEMA)
    expected = [
        (doc_id, text)
        for doc_id, text, host in rows
        if len(words_of(text)) > 50 and host != "spam"
    ]
    assert_same_documents(drop_low_quality(docs), docs, expected)


def test_beta_prior_fit_recovers_parameters_from_simulated_hosts(spark):
    rng = random.Random(0)
    doc_counts = [rng.randrange(5, 200) for _ in range(3000)]
    failure_rates = [rng.betavariate(4, 16) for _ in doc_counts]
    host_stats = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in zip(doc_counts, failure_rates)
    ]
    prior = BetaPrior.fit(
        table(spark, "host_docs bigint, host_failures bigint", host_stats)
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [], SCHEMA)).count() == 0
