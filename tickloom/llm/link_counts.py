"""Count aligned token id pairs between two vocabularies, and score each document by how frequent its links are.

A pair is counted once per document that links it (document frequency). An id's *best* matches are those with its
highest count. Each document stores its pairs in one packed value, which avoids exploding to one row per link.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize
from tickloom.llm.ragged import (
    find_sorted,
    from_varints,
    row_offsets,
    row_indices,
    row_sums,
    find_runs,
    to_list,
    to_varints,
)
from tickloom.llm.tasks import Columns, extended_schema, map_chunks
from tickloom.runtime import temporary_snapshots

# About 32 MiB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000
# A pair is packed into one integer: the A id in the high bits and the B id in this many low bits.
_ID_BITS = 20
_SCORE_COLUMNS = ["n_best", "count_sum"]


def pack_id_pairs(
    a_ids: np.ndarray, b_ids: np.ndarray, n_links: np.ndarray
) -> pa.Array:
    """Encode each text's sorted distinct pairs as varints: the delta from the previous pair, then its link count."""
    if max(a_ids.max(initial=0), b_ids.max(initial=0)) >> _ID_BITS:
        raise ValueError(
            f"Pairs can be counted for vocabularies of up to {1 << _ID_BITS} ids."
        )
    links = (row_indices(n_links) << _ID_BITS | a_ids) << _ID_BITS | b_ids
    links.sort()
    run_starts, link_counts = find_runs(links)
    distinct = links.take(run_starts)
    bounds = run_starts.searchsorted(row_offsets(n_links))
    deltas = np.diff(distinct, prepend=0)
    text_starts = bounds[:-1][n_links > 0]
    deltas[text_starts] = distinct[text_starts] & ((1 << 2 * _ID_BITS) - 1)
    return to_varints(
        np.column_stack([deltas, link_counts]).ravel(), 2 * np.diff(bounds)
    )


def merge_id_pairs(id_pairs: pa.Array) -> pa.Array:
    """Merge the packed pairs of a text's pieces into a single packed value."""
    pairs, link_counts, _ = _unpack_id_pairs(id_pairs)
    distinct, index = np.unique(pairs, return_inverse=True)
    packed = np.column_stack(
        [np.diff(distinct, prepend=0), np.bincount(index, link_counts).astype(np.int64)]
    )
    return to_varints(packed.ravel(), np.array([packed.size]))


def _unpack_id_pairs(id_pairs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened pairs of all texts, each pair's link count, and the number of pairs per text."""
    values, sizes = from_varints(id_pairs)
    sums, sizes = row_offsets(values[::2]), sizes // 2
    return (
        sums[1:] - np.repeat(sums[row_offsets(sizes)[:-1]], sizes),
        values[1::2],
        sizes,
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Aggregate ``id_pairs`` into a mapping between the vocabularies: ``a_id, b_id, n_documents, is_best``.

    Every row counts as a document, including duplicates. Pairs are pre-aggregated within tasks to avoid hot keys.
    """
    counts = map_chunks(
        aligned.select("id_pairs"),
        _count_pairs,
        "pair long, n_documents long",
        "id_pairs",
    )
    counts = counts.groupBy("pair").agg(F.sum("n_documents").alias("n_documents"))
    a_id = F.shiftright("pair", _ID_BITS).cast("int")
    b_id = (F.col("pair") % (1 << _ID_BITS)).cast("int")
    is_best = F.col("n_documents") == F.max("n_documents").over(
        Window.partitionBy(a_id)
    )
    return counts.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "n_documents", is_best.alias("is_best")
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with ``n_best`` (links to a best match) and ``count_sum`` (pair counts summed over links).

    Both are 0 for a document with no links. The most frequent pairs are broadcast, up to ``MAX_BROADCAST_PAIRS``. The
    remaining rare pairs are looked up with a join.
    """
    row = F.struct(
        *(f"`{name}`" for name in aligned.drop("id_pairs", *_SCORE_COLUMNS).columns)
    ).alias("row")
    with temporary_snapshots() as keep:
        rows = materialize(
            aligned.select(
                row, F.monotonically_increasing_id().alias("number"), "id_pairs"
            )
        )
        pair = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
        counts = materialize(
            count_id_pairs(rows).select(pair.alias("pair"), "n_documents", "is_best")
        )
        is_rare = F.col("n_documents") < (min_count := _min_broadcast_count(counts))
        frequent_pairs = [
            column.to_numpy()
            for column in counts.filter(~is_rare).toArrow().sort_by("pair").columns
        ]
        kernel = partial(
            _score_chunk, aligned.sparkSession.sparkContext.broadcast(frequent_pairs)
        )
        added_fields = "n_best long, count_sum long, others array<struct<pair: long, repeats: long>>"
        scored = map_chunks(
            rows,
            kernel,
            extended_schema(rows.drop("id_pairs"), added_fields),
            "id_pairs",
        )
        scored = (
            _with_rare_pairs(materialize(scored), counts.filter(is_rare))
            if min_count
            else scored
        )
        return keep(materialize(scored.select("row.*", *_SCORE_COLUMNS)))


def _min_broadcast_count(counts: DataFrame) -> int:
    """Return the smallest power-of-two count threshold that satisfies the broadcast limit, or 0 if all pairs fit."""
    histogram = sorted(
        counts.groupBy(F.length(F.bin("n_documents"))).count().collect(), reverse=True
    )
    totals = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(histogram, totals)
            if total > MAX_BROADCAST_PAIRS
        ),
        0,
    )


def _with_rare_pairs(scored: DataFrame, counts: DataFrame) -> DataFrame:
    by_doc = (
        scored.select("number", F.inline("others"))
        .join(counts, "pair")
        .groupBy("number")
    )
    weights = {
        "n_best": F.col("is_best").cast("long"),
        "count_sum": F.col("n_documents"),
    }
    rare_scores = by_doc.agg(
        *(
            F.sum(F.col("repeats") * weight).alias(f"more_{name}")
            for name, weight in weights.items()
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in _SCORE_COLUMNS
    }
    return scored.drop("others").join(rare_scores, "number", "left").withColumns(totals)


def _count_pairs(chunk: pa.RecordBatch) -> Columns:
    pairs, n_documents = np.unique(
        _unpack_id_pairs(chunk["id_pairs"])[0], return_counts=True
    )
    return {"pair": pairs, "n_documents": n_documents}


def _score_chunk(frequent_pairs: Broadcast, chunk: pa.RecordBatch) -> Columns:
    known_pairs, n_documents, is_best = frequent_pairs.value
    pairs, link_counts, sizes = _unpack_id_pairs(chunk["id_pairs"])
    index = find_sorted(known_pairs, pairs)
    matched, unmatched = index >= 0, index < 0
    n_matched = row_sums(matched, sizes)
    index = index[matched]
    weights = link_counts[matched]
    rare_pairs = pa.StructArray.from_arrays(
        [pairs[unmatched], link_counts[unmatched]], ["pair", "repeats"]
    )
    return {
        "row": chunk["row"],
        "number": chunk["number"],
        "n_best": row_sums(weights * is_best[index], n_matched),
        "count_sum": row_sums(weights * n_documents[index], n_matched),
        "others": to_list(rare_pairs, sizes - n_matched),
    }
