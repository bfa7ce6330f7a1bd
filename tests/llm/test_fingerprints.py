"""Test fingerprints against a pure Python reference implementation and check their homomorphic properties."""

import hashlib
import random
import struct
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.builders import table
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tickloom.llm.fingerprints import (
    LANES,
    add,
    update_fingerprint,
    find_mismatched_groups,
    fingerprint,
    from_hex,
    estimate_similarity,
    subtract_fingerprint,
    sum_fingerprints,
    to_hex,
    update_sums,
    with_fingerprints,
)

# The seed used by Spark's ``xxhash64``.
SEED = 42


def plain_fingerprint(text):
    sums = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            bits = xxh64_intdigest(
                digest, xxh64_intdigest(struct.pack("<i", lane), SEED)
            )
            sums[lane] += (bits >> 16) % 2**16 * 2**16 + (1 if bits & 2 else -1)
    return [total % 2**32 for total in sums]


def generate_paragraphs(*seeds):
    return "\n".join(generate_text(seed, 6) for seed in seeds)


def compare_fingerprints(spark, pairs):
    left = fingerprint(F.col("left"))
    right = fingerprint(F.col("right"))
    return (
        table(spark, "left string, right string", pairs)
        .select(left == right, estimate_similarity(left, right))
        .collect()
    )


def test_edge_case_fingerprints_match_reference_and_round_trip_through_hex(spark):
    rows = [
        *edge_case_rows(),
        (20, "same\n" * 3000),
        (21, generate_paragraphs(*range(500))),
    ]
    docs = documents(spark, rows)
    fingerprinted_df = with_fingerprints(docs.withColumn("fingerprint", F.lit("stale")))
    assert fingerprinted_df.columns == [*docs.columns, "fingerprint"]
    hex_col = to_hex(F.col("fingerprint"))
    sums = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, lanes, "".join(f"{lane:08x}" for lane in lanes), lanes)
        for doc_id, lanes in sums
    ]
    assert_rows(
        fingerprinted_df.select("doc_id", "fingerprint", hex_col, from_hex(hex_col)),
        expected,
    )


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equal_pairs = [
        (generate_paragraphs(1, 2, 2, 3), generate_paragraphs(2, 3, 1, 2) + "\n\n"),
        (None, ""),
        ("", "\n"),
    ]
    unequal_pairs = [
        (generate_paragraphs(1, 2, 2), generate_paragraphs(1, 1, 2)),
        (generate_paragraphs(1, 1), ""),
        ("a\nb", "ab"),
        ("a", "A"),
    ]
    assert compare_fingerprints(spark, equal_pairs) == [(True, 1.0)] * 3
    assert all(
        not equal and 0 <= similarity < 1
        for equal, similarity in compare_fingerprints(spark, unequal_pairs)
    )


def test_add_and_subtract_match_paragraph_insertion_and_deletion(spark):
    left, right, combined = (
        fingerprint(F.lit(generate_paragraphs(*seeds)))
        for seeds in ([1, 2], [2, 3], [3, 2, 1, 2])
    )
    assert spark.range(1).select(
        add(left, right) == combined, subtract_fingerprint(combined, left) == right
    ).first() == (True, True)


def test_update_fingerprint_matches_fingerprint_of_edited_text(spark):
    rng = random.Random(5)
    edits = [(None, 0, 0, "new"), ("old", 1, 9, None)]
    for _ in range(300):
        text, replacement = (
            "".join(rng.choices("ab😀\n", k=rng.randrange(12))) for _ in range(2)
        )
        edits.append((text, rng.randint(0, len(text)), rng.randrange(6), replacement))
    edits_df = table(
        spark, "text string, start bigint, length bigint, replacement string", edits
    )
    text = F.col("text")
    start = F.col("start").cast("int")
    length = F.col("length").cast("int")
    updated_df = edits_df.select(
        update_fingerprint(fingerprint(text), text, start, length, F.col("replacement"))
    )
    edited_texts = (
        (old or "")[:offset] + (new or "") + (old or "")[offset + n :]
        for old, offset, n, new in edits
    )
    assert [lanes for (lanes,) in updated_df.collect()] == list(
        map(plain_fingerprint, edited_texts)
    )


@pytest.mark.parametrize("n_shared, n_own", [(0, 5), (4, 4), (200, 200), (18, 1)])
def test_estimate_similarity_approximates_paragraph_jaccard(spark, n_shared, n_own):
    size = n_shared + n_own
    starts = range(0, 40_000, 1000)
    pairs = [
        (
            generate_paragraphs(*range(start, start + size)),
            generate_paragraphs(*range(start + n_own, start + n_own + size)),
        )
        for start in starts
    ]
    errors = [
        similarity - n_shared / (size + n_own)
        for _, similarity in compare_fingerprints(spark, pairs)
    ]
    assert (
        abs(mean(errors)) < 0.05
        and mean(error**2 for error in errors) ** 0.5 < 0.8 / LANES**0.5
    )


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    rows = [
        (generate_paragraphs(n % 7, n), "hot" if n % 3 else None) for n in range(60)
    ] + [(None, "empty")]
    fingerprinted_df = with_fingerprints(
        documents(spark, rows, "text string, source string")
    )
    text_by_source = {
        source: "\n".join(
            text or "" for text, row_source in rows if row_source == source
        )
        for _, source in rows
    }
    assert_rows(
        sum_fingerprints(fingerprinted_df, ["source"]),
        [(key, plain_fingerprint(text)) for key, text in text_by_source.items()],
    )
    assert_rows(sum_fingerprints(fingerprinted_df.limit(0)), [([0] * LANES,)])


def create_fingerprinted_df(spark, rows):
    return with_fingerprints(documents(spark, rows, "text string, source string"))


def test_update_sums_applies_inserts_and_deletes_incrementally(spark):
    unchanged_rows = [
        (generate_paragraphs(n % 3, n), "hot" if n % 4 else None) for n in range(20)
    ]
    deleted_rows = [unchanged_rows[1], (generate_paragraphs(50), "gone"), (None, "hot")]
    inserted_rows = [
        (generate_paragraphs(60), "new"),
        (generate_paragraphs(61), None),
        (generate_paragraphs(61), None),
    ]
    sums_df = sum_fingerprints(
        create_fingerprinted_df(spark, unchanged_rows + deleted_rows), ["source"]
    )
    updated_df = update_sums(
        sums_df,
        create_fingerprinted_df(spark, inserted_rows),
        create_fingerprinted_df(spark, deleted_rows),
        ["source"],
    )
    texts_by_source = {
        key: [text for text, source in unchanged_rows + inserted_rows if source == key]
        for key in ("hot", "gone", "new", None)
    }
    assert_rows(
        updated_df,
        [
            (key, plain_fingerprint("\n".join(texts)))
            for key, texts in texts_by_source.items()
        ],
    )


def test_find_mismatched_groups_ignores_reordering_and_returns_missing_row_fingerprints(
    spark,
):
    retained_rows = [
        (generate_paragraphs(1, 2, 3), "a"),
        (generate_paragraphs(4), "b"),
        (generate_paragraphs(5), None),
        (None, "empty"),
    ]
    missing_rows = [
        (generate_paragraphs(4), "b"),
        (generate_paragraphs(6, 7), None),
        (generate_paragraphs(8), "c"),
    ]
    copy_df = create_fingerprinted_df(
        spark,
        [
            *retained_rows[1:3],
            (generate_paragraphs(3), "a"),
            (generate_paragraphs(2, 1), "a"),
        ],
    )
    mismatched_df = find_mismatched_groups(
        create_fingerprinted_df(spark, retained_rows + missing_rows),
        copy_df,
        ["source"],
    )
    assert_rows(
        mismatched_df,
        [(source, plain_fingerprint(text)) for text, source in missing_rows],
    )
    assert_rows(find_mismatched_groups(copy_df.limit(0), copy_df.limit(0)), [])


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
