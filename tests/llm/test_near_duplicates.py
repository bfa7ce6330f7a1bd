import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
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
from tickloom.llm import near_duplicates
from tickloom.llm.components import connected_components
from tickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickloom.llm.superminhash import (
    SimilarityConfig,
    draw_shuffle_step,
    compute_signatures,
)


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_duplicate_groups(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    labels = reference_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed, n_texts):
    """Generate texts by changing one to three words of an earlier text, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, 110).split()]
    while len(variants) < n_texts:
        words = list(rng.choice(variants))
        for i in rng.sample(range(len(words)), rng.choice([1, 1, 2, 3])):
            words[i] = f"new{len(variants)}"
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_signatures_match_full_permutations_without_early_stopping():
    signature_size = 16
    set_sizes = np.array([1, 0, 3, 200, 17])
    elements = np.random.default_rng(0).integers(0, 2**64, set_sizes.sum(), np.uint64)
    steps = [
        draw_shuffle_step(elements, rank, signature_size)
        for rank in range(signature_size)
    ]
    expected = np.full((len(set_sizes), signature_size), 2**64 - 1, np.uint64)
    for element, set_index in enumerate(np.repeat(range(len(set_sizes)), set_sizes)):
        slots = list(range(signature_size))
        for rank, (swap_indices, hash_values) in enumerate(steps):
            slots[rank], slots[swap_indices[element]] = (
                slots[swap_indices[element]],
                slots[rank],
            )
            expected[set_index, slots[rank]] = min(
                expected[set_index, slots[rank]], hash_values[element]
            )
    assert np.array_equal(
        compute_signatures(elements, set_sizes, signature_size), expected
    )


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    n_pairs, signature_size, jaccard = 2000, 128, 0.5
    unions = np.random.default_rng(0).integers(0, 2**64, (n_pairs, 40), np.uint64)
    left, right = (
        compute_signatures(side.ravel(), np.full(n_pairs, 30), signature_size)
        for side in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    assert estimates.var() < 0.65 * jaccard * (1 - jaccard) / signature_size


def test_connected_components_handles_long_paths_and_star_over_multiple_contractions(
    spark,
):
    nodes = random.Random(0).sample(range(10_000), 600)
    edges = [
        *pairwise(nodes[:200]),
        *pairwise(nodes[200:400]),
        *((nodes[400], node) for node in nodes[401:]),
    ]
    labels = dict(
        connected_components(
            table(spark, "a bigint, b bigint", edges), max_links_in_task=150
        ).collect()
    )
    assert (
        len(labels) == 600
        and len(set(labels.values())) == 3
        and all(labels[a] == labels[b] for a, b in edges)
    )


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir, "near_duplicate_groups")


def test_finds_all_duplicates_when_buckets_span_many_tiles(spark, monkeypatch):
    components_spy = Mock(wraps=connected_components)
    monkeypatch.setattr(near_duplicates, "connected_components", components_spy)
    base_words = generate_text(5, 24).split()
    borderline_texts = [" ".join(base_words[:n_words]) for n_words in (24, 21, 18)]
    texts = [
        *generate_near_duplicates(1, 150),
        *generate_near_duplicates(2, 30),
        *borderline_texts,
        *[generate_text(3, 40)] * 120,
        "A b",
        "a\tB ",
        "a b c",
        "",
        "",
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    groups_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent=85), block_shingles=4000
    )
    assert_rows(groups_df.drop("row_key"), reference_duplicate_groups(rows, 85))
    assert components_spy.call_count == 2


def test_templated_pages_are_pruned_from_second_pass_without_missing_duplicates(
    spark, monkeypatch
):
    row_counts = []
    original_fn = near_duplicates._remaining_seats
    monkeypatch.setattr(near_duplicates, "CROWD_NODES", 5)
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_seats",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    template = generate_text(1, 80).split()
    page_bodies = [generate_text(100 + n, 24).split() for n in range(300)]
    pages = [" ".join(template + words) for words in page_bodies]
    # Each page has 100 shingles; these truncated copies retain 83 to 88 of them.
    truncated_pages = [
        " ".join(template + words[: 7 + n % 6])
        for n, words in enumerate(page_bodies[-12:])
    ]
    rows = list(
        enumerate(
            [*pages, *truncated_pages, *(f"{page} more" for page in pages[100:110])]
        )
    )
    groups_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent=85), block_shingles=8000
    )
    assert_rows(groups_df.drop("row_key"), reference_duplicate_groups(rows, 85))
    assert row_counts[0] < 2 * len(pages)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    duplicate_rows = [
        (30, generate_text(10, 90) + " more"),
        (31, generate_text(6, 59_000)),
        (None, generate_text(8, 70)),
        (32, "ONE"),
    ]
    docs = documents(spark, edge_case_rows() + duplicate_rows)
    expected = [
        row
        for row in dict.fromkeys(edge_case_rows())
        if row != (None, generate_text(10, 90))
    ] + duplicate_rows[:1]
    assert_same_documents(drop_near_duplicates(docs), docs, expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
