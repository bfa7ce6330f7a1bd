"""Assign indivisible groups of documents to shards using best-fit decreasing bin packing.

There are too many groups for one task, so packing is hierarchical. Groups are hash-partitioned into pools, which are
packed in parallel into bundles (the ``parcel`` column), each a small fraction of a shard. Bundles are pooled and
repacked into larger ones while most are underfilled. Pools of the final bundles, each with enough data for many
shards, are then packed into shards by the same algorithm. Each packing task handles at most one pool.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.balanced_tree import BalancedTree
from tickloom.llm.frames import skew_join, numbered, materialize, text_or_empty
from tickloom.llm.ragged import to_binary
from tickloom.llm.tasks import Columns, map_groups
from tickloom.runtime import broadcast_if_small, temporary_snapshots

GROUPS_PER_POOL = 20_000
# Approximate total number of bundles across all shards, and the minimum number per shard.
TARGET_PARCELS, MIN_PARCELS_PER_SHARD = 16_384, 16
_BUNDLED_GROUP_SCHEMA = "group binary, size long, parcel binary"


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items largest first in the fullest bin that fits, or in a new bin.

    Ties in size are broken by input order. An item that exceeds the capacity gets its own bin.
    """
    order = np.argsort(-sizes, kind="stable")
    open_bins = BalancedTree()
    bins = np.empty(len(sizes), np.int64)
    n_bins = 0
    min_size = int(sizes.min(initial=capacity))
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = open_bins.pop_at_least((size,)) or (capacity, n_bins)
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_space - size >= min_size:
            open_bins.add((free_space - size, bin_id))
    return bins


def best_fit_fixed_bins(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Run best-fit decreasing on a fixed number of bins, all initially open with the mean load as their capacity.

    An item that fits nowhere goes to the least-loaded bin. A bin that exceeds the capacity is closed, and the capacity
    is recomputed for the remaining bins. No bin stays empty while another holds two items of non-zero size.
    """
    order = np.argsort(-sizes, kind="stable")
    # Key bins by negative load, which orders them by free space regardless of the capacity.
    open_bins = BalancedTree()
    bins = np.empty(len(sizes), np.int64)
    remaining = int(sizes.sum())
    n_open = n_bins
    for index in range(n_bins):
        open_bins.add((0, index))
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        neg_load, bin_id = (
            open_bins.pop_at_least((size - remaining // n_open,))
            or open_bins.pop_greatest()
        )
        open_bins.add((neg_load - size, bin_id))
        bins[item] = bin_id
        if size - neg_load > remaining // n_open:
            while -(fullest := open_bins.pop_at_least(()))[0] > remaining // n_open:
                remaining = remaining + fullest[0]
                n_open = n_open - 1
            open_bins.add(fullest)
    return bins


def plan_shards(
    groups: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    groups_per_pool: int = GROUPS_PER_POOL,
) -> DataFrame:
    """Return ``group, shard`` assignments for a DataFrame with a unique binary ``group`` key and its ``size``.

    Pass either a shard ``capacity`` to heuristically minimize the shard count, or ``n_shards`` to get that many shards
    of near-equal size. A group that exceeds the capacity or the balanced shard size gets its own shard.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )

    def pack_level(items: DataFrame, n_items: int) -> DataFrame:
        pooled = _with_pool(items, math.ceil(n_items / groups_per_pool))
        bundled = materialize(
            map_groups(
                pooled,
                ["pool"],
                partial(_bundle_groups, bundle_size),
                _BUNDLED_GROUP_SCHEMA,
            )
        )
        bundles = materialize(
            bundled.groupBy(F.col("parcel").alias("group")).agg(
                F.sum("size").alias("size")
            )
        )
        n_bundles = bundles.count()
        # Best fit leaves at most one half-empty bundle per pool, so exceeding this bound means the pools were too small.
        if max(2 * total // bundle_size, TARGET_PARCELS) < n_bundles < n_items:
            assignments = pack_level(bundles, n_bundles)
        else:
            assignments = _assign_bundles_to_shards(
                bundles, n_bundles, capacity, n_shards
            )
        shard_lookup = broadcast_if_small(
            assignments.toDF("parcel", "shard"), n_bundles
        )
        return bundled.join(shard_lookup, "parcel").select("group", "shard")

    with temporary_snapshots() as keep_snapshot:
        groups = materialize(groups.select("group", F.col("size").cast("long")))
        shard_size = capacity or _balanced_shard_size(groups, n_shards)
        n_groups, total = groups.agg(
            F.count("*"),
            F.greatest(F.sum(F.least("size", F.lit(shard_size))), F.lit(1)),
        ).first()
        bundle_size = max(
            shard_size
            // max(
                TARGET_PARCELS // math.ceil(total / shard_size), MIN_PARCELS_PER_SHARD
            ),
            1,
        )
        return keep_snapshot(materialize(pack_level(groups, n_groups)))


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    order_by: Column,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` from ``plan_shards``, and ``slot``, the zero-based row number within the shard by ``order_by``.

    Rows with the same ``group`` share a shard. A null group is treated as the empty string, and a null size as 0. Null
    sort keys come last, and ties get consecutive slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    sharded = _placed(df, group, size, order_by, capacity, n_shards)
    indexed = numbered(
        sharded, ["shard", F.asc_nulls_last("order"), "group", "spread"], "position"
    )
    shard_starts = materialize(
        indexed.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = (F.col("position") - F.col("first")).alias("slot")
    return indexed.join(
        broadcast_if_small(shard_starts, shard_starts.count()), "shard"
    ).select("row.*", "shard", slot)


def text_size(text: Column) -> Column:
    """Return the size of a text in bytes, including its terminator."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    capacity: int | None = None,
    n_shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write documents to a new Parquet table partitioned by ``shard``, keeping identical texts in the same shard."""
    text = docs[text_col]
    sharded = _placed(docs, text, text_size(text), docs[id_col], capacity, n_shards)
    sorted_docs = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "order"
    )
    sorted_docs.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _placed(
    df: DataFrame,
    group: Column,
    size: Column,
    order_by: Column,
    capacity: int | None,
    n_shards: int | None,
) -> DataFrame:
    row_struct = F.struct(
        *(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)
    )
    keyed = df.select(
        row_struct.alias("row"),
        F.unhex(F.md5(text_or_empty(group))).alias("group"),
        F.coalesce(size, F.lit(0)).alias("size"),
        order_by.alias("order"),
        F.monotonically_increasing_id().alias("spread"),
    )
    keyed = materialize(keyed)
    shard_plan = plan_shards(
        keyed.groupBy("group").agg(F.sum("size").alias("size")), capacity, n_shards
    )
    return skew_join(keyed, shard_plan, "group", F.col("spread"))


def _balanced_shard_size(groups: DataFrame, n_shards: int) -> int:
    """Return the mean size of the remaining shards after each oversized group gets its own shard."""
    shard_size = 2**63 - 1
    while True:
        fits = F.col("size") <= shard_size
        n_oversized, remaining_size = groups.agg(
            F.count_if(~fits), F.sum(F.when(fits, F.col("size")))
        ).first()
        shard_size, prev_shard_size = (
            -(-(remaining_size or 1) // (n_shards - n_oversized)),
            shard_size,
        )
        if shard_size >= prev_shard_size:
            return shard_size


def _with_pool(items: DataFrame, n_pools: int) -> DataFrame:
    return items.withColumn("pool", F.pmod(F.xxhash64("group"), F.lit(max(n_pools, 1))))


def _assign_bundles_to_shards(
    bundles: DataFrame, n_bundles: int, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Return ``group, shard`` with zero-based shard ids. With ``n_shards``, shards are assigned to pools round-robin."""
    n_pools = min(math.ceil(n_bundles / (2 * TARGET_PARCELS)), n_shards or n_bundles)
    kernel = partial(_load, capacity, n_shards, n_pools)
    assignments = map_groups(
        _with_pool(bundles, n_pools), ["pool"], kernel, "group binary, shard int"
    )
    if n_shards or n_pools < 2:
        return assignments
    assignments = materialize(assignments.withColumnRenamed("shard", "bin"))
    dense_shard_ids = numbered(assignments.select("bin").distinct(), ["bin"], "shard")
    return assignments.join(dense_shard_ids, "bin").select(
        "group", F.col("shard").cast("int")
    )


def _bundle_groups(bundle_size: int, pool: pa.RecordBatch) -> Columns:
    pool = pool.sort_by("group")
    bundle_ids = pool["pool"].to_numpy() << 32 | best_fit_decreasing(
        pool["size"].to_numpy(), bundle_size
    )
    return {
        "group": pool["group"],
        "size": pool["size"],
        "parcel": to_binary(bundle_ids, np.ones_like(bundle_ids)),
    }


def _load(
    capacity: int | None, n_shards: int | None, n_pools: int, pool: pa.RecordBatch
) -> Columns:
    pool = pool.sort_by("group")
    sizes = pool["size"].to_numpy()
    pool_id = pool["pool"][0].as_py()
    bins = (
        best_fit_decreasing(sizes, capacity)
        if capacity
        else best_fit_fixed_bins(sizes, len(range(pool_id, n_shards, n_pools)))
    )
    return {"group": pool["group"], "shard": pool_id + n_pools * bins}
