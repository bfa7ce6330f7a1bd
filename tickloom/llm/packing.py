"""Bin-pack document pieces into as few training sequences as possible, with a lower bound on the number needed.

Pieces are hash-partitioned into pools of bounded size, and each pool runs best-fit decreasing. Dual feasible functions
give a lower bound on each pool's sequence count; a pool that meets it is optimal and final. Pools with an optimality
gap shuffle their unfilled sequences into new pools, which repack them and keep the result if it uses fewer sequences.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize
from tickloom.llm.ragged import row_offsets
from tickloom.llm.tasks import Columns, map_groups
from tickloom.runtime import temporary_snapshots, union_all

PIECES_PER_POOL = 50_000
# A sequence id holds the pool id in the high bits and the index within the pool in this many low bits.
_SEQUENCE_BITS = 32
# The bound is valid for any choice of parameters; trying more of them only tightens it.
_MAX_THRESHOLDS, _MAX_STAIRS = 1024, 32
_PLACEMENT_SCHEMA = "row long, rank long, length long, pool long, sequence_id long, offset long, fill long, gap long"


class PackingReport(NamedTuple):
    n_sequences: int
    lower_bound: int
    padding: int


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin index, placing pieces longest first into the fullest bin that still has room."""
    order = np.argsort(-lengths, kind="stable")
    free_spaces: list[int] = []
    bins_by_space: dict[int, list[int]] = defaultdict(list)
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(free_spaces, length)
        if best_fit == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit]
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del free_spaces[best_fit]
        if not bins_by_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_space[free_space - length].append(bin_id)
        bins[piece] = bin_id
    return bins


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``counts`` pieces of each length.

    A dual feasible function rescales lengths so that any pieces that fit in a bin still fit; the rescaled total divided
    by the rescaled capacity is then a lower bound. Uses the families of Martello and Toth, of Carlier, Clautiaux and
    Moukrim, and of Fekete and Schepers.
    """

    def compute_bound(scaled_lengths: np.ndarray, scaled_capacity: int) -> int:
        return -(-int(scaled_lengths @ counts) // scaled_capacity)

    bounds = [compute_bound(lengths, capacity), int(counts.any())]
    short_lengths = lengths[(lengths > 0) & (2 * lengths <= capacity)]
    for threshold in short_lengths[
        :: len(short_lengths) // _MAX_THRESHOLDS + 1
    ].tolist():
        rounded = np.where(
            lengths > capacity - threshold,
            capacity,
            np.where(lengths < threshold, 0, lengths),
        )
        slots = capacity // threshold
        used_slots = np.where(
            2 * lengths > capacity,
            slots - (capacity - lengths) // threshold,
            lengths // threshold,
        )
        bounds += [
            compute_bound(rounded, capacity),
            compute_bound(
                np.where(2 * lengths == capacity, slots, 2 * used_slots), 2 * slots
            ),
        ]
    for n_steps in range(1, _MAX_STAIRS + 1):
        step, remainder = np.divmod((n_steps + 1) * lengths, capacity)
        bounds.append(
            compute_bound(
                np.where(remainder == 0, n_steps * lengths, step * capacity),
                n_steps * capacity,
            )
        )
    return max(bounds)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    pieces_per_pool: int = PIECES_PER_POOL,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Add ``sequence_id``, a contiguous ``offset``, and ``gap`` to rows with a ``length`` of at most ``capacity``.

    ``gap`` is the number of sequences by which the piece's final pool exceeds its lower bound; 0 proves that pool
    optimal. ``key_cols`` determine pools and break ties, so the packing does not depend on the input's partitioning.
    Null and duplicate keys are allowed, a null length counts as 0, and a piece longer than ``capacity`` is an error.
    Other columns are passed through, except that those named like the added columns are overwritten.

    Pools exchange pieces until the sequence count stops decreasing or ``max_exchanges`` is reached.
    """
    added_cols = ["sequence_id", "offset", "gap"]
    rows = pieces.drop(*added_cols).select(
        F.struct("*").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(*key_cols).alias("rank"),
        F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length"),
    )
    rows = materialize(rows)
    with temporary_snapshots() as keep:
        placements = keep(
            materialize(
                _place_pieces(
                    rows.drop("piece"), capacity, pieces_per_pool, max_exchanges
                )
            )
        )
    return rows.join(placements.select("row", *added_cols), "row").select(
        "piece.*", *added_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(pieces.ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        ids.alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def report_packing(packed: DataFrame, capacity: int) -> PackingReport:
    """Report the sequence count, lower bound and padding. Collects at most ``capacity + 1`` histogram rows."""
    histogram = packed.groupBy(F.coalesce("length", F.lit(0))).count().collect()
    lengths, counts = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    n_sequences = packed.select("sequence_id").distinct().count()
    padding = n_sequences * capacity - int(lengths @ counts)
    return PackingReport(n_sequences, lower_bound(lengths, counts, capacity), padding)


def _place_pieces(
    pieces: DataFrame, capacity: int, pieces_per_pool: int, max_exchanges: int | None
) -> DataFrame:
    # Partition duplicates of a key by row id; otherwise they would all land in the same pool.
    first_rows = (
        pieces.groupBy("rank")
        .agg(F.min("row").alias("row"), F.lit(True).alias("original"))
        .drop("rank")
    )
    partition_key = F.when(F.col("original"), F.col("rank")).otherwise(
        F.xxhash64("row")
    )
    pending = pieces.join(first_rows, "row", "left").withColumns(
        {"lot": partition_key, "sequence_id": F.col("row")}
    )
    n_pieces = pieces.count()
    n_sequences = math.inf
    first_pool = 0
    finalized = []
    is_open = (F.col("gap") > 0) & (F.col("fill") < capacity)
    for exchange in count():
        n_pools = max(math.ceil(n_pieces / pieces_per_pool), 1)
        pool = (first_pool + F.pmod("lot", F.lit(n_pools))).alias("pool")
        pooled = pending.select("row", "rank", "length", "sequence_id", pool)
        placed = materialize(
            map_groups(
                pooled, ["pool"], partial(_pack_pool, capacity), _PLACEMENT_SCHEMA
            )
        )
        is_sequence_start = F.col("offset") == 0
        n_placed, n_open, n_pieces, multiple_open_pools = placed.agg(
            F.count_if(is_sequence_start),
            F.count_if(is_sequence_start & is_open),
            F.count_if(is_open),
            F.min(F.when(is_open, F.col("pool")))
            < F.max(F.when(is_open, F.col("pool"))),
        ).first()
        if (
            not multiple_open_pools
            or n_placed >= n_sequences
            or exchange == max_exchanges
        ):
            break
        finalized.append(placed.filter(~is_open))
        pending = placed.filter(is_open).withColumn("lot", F.xxhash64("sequence_id"))
        n_sequences = n_open
        first_pool = first_pool + n_pools
    return union_all([*finalized, placed])


def _pack_pool(capacity: int, pool: pa.RecordBatch) -> Columns:
    """Repack a pool with best-fit decreasing, keeping the existing assignment if it uses fewer sequences."""
    pool = pool.sort_by([("rank", "ascending"), ("row", "ascending")])
    lengths = pool["length"].to_numpy()
    if not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Pieces must have 0 to {capacity} tokens.")
    _, current_bins = np.unique(pool["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[order] = (
        row_offsets(lengths[order])[:-1] - row_offsets(bin_loads)[bins[order]]
    )
    gap = len(bin_loads) - lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    return {
        **{name: pool[name] for name in ("row", "rank", "length", "pool")},
        "sequence_id": pool["pool"].to_numpy() << _SEQUENCE_BITS | bins,
        "offset": offsets,
        "fill": bin_loads[bins],
        "gap": np.full(len(bins), gap),
    }
