"""Test the transducer against a sorted list, and the source audit against a pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows
from tickloom.llm import divergence, lexicon, queries
from tickloom.llm import transducer as transducers
from tickloom.llm.divergence import audit_sources
from tickloom.llm.transducer import Transducer

SCHEMA = "text string, lang string, source string"
keys = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), max_size=6).map(
    b"".join
)


def reference_audit(rows, min_documents=3, top_terms=200):
    doc_freqs = Counter()
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = [
            term.encode().lower()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        ]
        doc_freqs.update((lang, term) for term in set(terms))
        counts[lang][source].update(terms)
    for lang, sources in counts.items():
        vocabulary = [
            term
            for (term_lang, term), n in doc_freqs.items()
            if term_lang == lang and n >= min_documents
        ]

        def smoothed_probs(term_counts):
            total = sum(term_counts[term] for term in vocabulary) + len(vocabulary)
            return [1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary]

        lang_probs, source_probs = smoothed_probs(sum(sources.values(), Counter())), {
            name: smoothed_probs(n) for name, n in sources.items()
        }
        for source in sources:
            pairs = {
                other.encode(): sum(
                    (p - q) ** 2 // q
                    for p, q in zip(source_probs[source], source_probs[other])
                )
                for other in sources.keys() - {source}
            }
            term_probs = zip(vocabulary, source_probs[source], lang_probs)
            terms = {
                term: (p - q) ** 2 // q
                for term, p, q in term_probs
                if sources[source][term] and p > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
                yield from (
                    (lang, source, part, item.decode(), scores[item], n)
                    for n, item in enumerate(ranked, 1)
                )


def generate_edge_case_corpus():
    rng = random.Random(3)
    terms = [
        "a",
        "A",
        "ab",
        "aB",
        "Äb",
        "äb",
        "z",
        "雲",
        "￿",
        "😀",
        "x y",
        "long" * 900,
        *"defghijklm",
    ]
    rows = [
        (
            "".join(
                term + rng.choice(" 1_-\n\0")
                for term in rng.choices(terms, k=rng.randrange(9))
            ),
            lang,
            source,
        )
        for lang in ("en", "en", "e", "ÿ", "", None)
        for source in ("big", "big", "big", "😀", "￿", "b", "c", "", None)
    ]
    rows += [(text, "en", "odd") for _, text in edge_case_rows()]
    rows += [
        ("12 34", "en", "no terms"),
        (None, "en", "no text"),
        ("rare", "few", "s"),
        ("rare", "few", "t"),
    ]
    return rows + [("same same words", "alone", "s")] * 3


@given(st.sets(keys), st.lists(keys))
def test_transducer_maps_keys_to_ordinals_and_is_minimal(members, probes):
    members = sorted(members)
    transducer = Transducer.from_bytes(Transducer.build(members).to_bytes())
    ordinals = transducer.ordinals(pa.array(members + probes, pa.binary()))
    assert ordinals.tolist() == [
        members.index(key) if key in members else -1 for key in members + probes
    ]
    assert [transducer.spell(ordinal) for ordinal in range(len(members))] == members
    prefixes = {key[:size] for key in members for size in range(len(key) + 1)}
    suffix_sets = {
        frozenset(key[len(prefix) :] for key in members if key.startswith(prefix))
        for prefix in prefixes
    }
    assert transducer.start == len(suffix_sets)


@given(st.sets(keys), st.lists(keys), st.integers(1, 200))
def test_chunked_chain_traversal_preserves_ordinals(members, probes, chunk_bytes):
    members = sorted(members)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(transducers, "WORD_BYTES", 0)
        patch.setattr(transducers, "STRETCH_BYTES", chunk_bytes)
        ordinals = Transducer.build(members).ordinals(
            pa.array(members + probes, pa.binary())
        )
    assert ordinals.tolist() == [
        members.index(key) if key in members else -1 for key in members + probes
    ]


def test_long_key_lookup_has_bounded_step_count(monkeypatch):
    long_key = random.Random(1).randbytes(100_000)
    members = sorted(
        [
            long_key,
            long_key + b"s",
            b"un" + long_key,
            long_key[:50_000],
            long_key[:70_000] + long_key[70_001:],
            b"a",
        ]
    )
    probes = [
        long_key[:-1],
        long_key + b"t",
        long_key[:60_000] + b"?" + long_key[60_000:],
    ]
    calls = []
    original_find_sorted = transducers.find_sorted
    monkeypatch.setattr(
        transducers,
        "find_sorted",
        lambda *args: calls.append(1) or original_find_sorted(*args),
    )
    assert Transducer.build(members).ordinals(pa.array(members + probes)).tolist() == [
        *range(6),
        -1,
        -1,
        -1,
    ]
    assert len(calls) < 200


def test_repeated_long_text_without_separators_is_single_term(spark):
    text = "".join(random.Random(2).choices("雲雨風雪山川", k=40_000))
    rows = [(text, "zh", source) for source in "sst"] + [
        ("short words", "zh", source) for source in "ttu"
    ]
    assert_rows(audit_sources(documents(spark, rows, SCHEMA)), reference_audit(rows))


@pytest.mark.parametrize("members", [[b"b", b"a"], [b"a", b"a"], [b"", b""]])
def test_rejects_unsorted_or_duplicate_keys(members):
    with pytest.raises(ValueError, match="strictly ascending"):
        Transducer.build(members)


def test_edge_case_rows_match_reference(spark):
    rows = generate_edge_case_corpus()
    assert_rows(
        audit_sources(documents(spark, rows, SCHEMA), top_terms=4),
        reference_audit(rows, top_terms=4),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_audit_is_independent_of_sharding_tiling_and_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lexicon, "SHARD_BYTES", 30)
    monkeypatch.setattr(lexicon, "BLOCK_ORDINALS", 5)
    monkeypatch.setattr(lexicon, "BLOCK_PARTITIONS", 2)
    monkeypatch.setattr(divergence, "BAND_SOURCES", 3)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
    rows = generate_edge_case_corpus()
    assert_rows(
        audit_sources(documents(spark, rows, SCHEMA), min_documents=2),
        reference_audit(rows, min_documents=2),
    )


def test_smoothed_probability_is_exact_when_product_exceeds_64_bits(spark):
    count, total = 10**13 + 7, 3 * 10**14
    counts_df = spark.range(1).select(
        F.lit(count).alias("count"),
        F.lit(total).alias("total"),
        F.lit(9).alias("n_terms"),
    )
    assert counts_df.select(divergence._smoothed_probability("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 1) // (total + 9)


@pytest.mark.parametrize("rows", [[], [("one", "en", "s"), ("two", "en", "t")]])
def test_handles_empty_vocabulary(spark, rows):
    assert_rows(audit_sources(documents(spark, rows, SCHEMA)), reference_audit(rows))


def test_source_divergence_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "text", "lang", "source")
    assert_rows(queries.source_divergence(spark, sample_dir), reference_audit(rows))
