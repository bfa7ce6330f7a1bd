import math
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, table
from tickloom.llm import sharding
from tickloom.llm.balanced_tree import BalancedTree
from tickloom.llm.queries import shard_manifest
from tickloom.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    best_fit_fixed_bins,
    plan_shards,
    text_size,
    write_shards,
)


def validate_shards(rows, group_key):
    shards, shard_by_group = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: row.slot):
        assert (
            row.slot == len(shards[row.shard])
            and shard_by_group.setdefault(group_key(row), row.shard) == row.shard
        )
        shards[row.shard].append(row)
    return shards


def test_tree_stays_balanced_with_sorted_input():
    tree = BalancedTree()
    for key in range(4096):
        tree.add((key,))
    assert [tree.pop_at_least((1000,)) for _ in range(3097)] == [
        *((n,) for n in range(1000, 4096)),
        None,
    ]
    assert tree.height <= 1.45 * math.log2(1000)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 120), max_size=200))
def test_best_fit_decreasing_assigns_each_item_to_tightest_bin(sizes):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            (space, bin_id)
            for bin_id, space in enumerate(free_space)
            if space >= sizes[item]
        ]
        if not candidate_bins:
            free_space.append(100)
        expected[item] = (
            min(candidate_bins)[1] if candidate_bins else len(free_space) - 1
        )
        free_space[expected[item]] -= sizes[item]
    assert (
        dict(enumerate(best_fit_decreasing(np.array(sizes, np.int64), 100).tolist()))
        == expected
    )


def test_oversized_group_leaves_other_shards_balanced():
    sizes = np.append(np.random.default_rng(0).integers(1, 200, 3000), 150_000)
    max_load, *other_loads = sorted(
        np.bincount(best_fit_fixed_bins(sizes, 16), sizes), reverse=True
    )
    assert (
        max_load == 150_000
        and len(other_loads) == 15
        and max(other_loads) < 1.005 * min(other_loads)
    )


def compute_shard_loads(spark, sizes, **options):
    rows = [(str(group_id), size) for group_id, size in enumerate(sizes)]
    groups_df = table(spark, "group string, size bigint", rows).withColumn(
        "group", F.col("group").cast("binary")
    )
    group_ids, shards = zip(
        *sorted(
            (int(group), shard)
            for group, shard in plan_shards(groups_df, **options).collect()
        )
    )
    assert list(group_ids) == list(range(len(sizes)))
    return np.bincount(shards, sizes)


@pytest.mark.parametrize(
    "sizes, least, most",
    [
        ([10_000] * 20, 10_000, 20_000),
        ([100_000] * 17 + [100] * 5000, 133_000, 200_000),
    ],
)
def test_equal_sized_groups_leave_no_shard_empty(spark, sizes, least, most):
    loads = compute_shard_loads(spark, sizes, n_shards=16)
    assert len(loads) == 16 and least <= loads.min() and loads.max() == most


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=3, max_size=7))
def test_max_load_is_near_optimal_for_small_inputs(sizes):
    loads = np.bincount(best_fit_fixed_bins(np.array(sizes), 3), sizes, 3)
    optimal_max_load = min(
        np.bincount(bins, sizes).max() for bins in product(range(3), repeat=len(sizes))
    )
    assert loads.min() > 0 and loads.max() <= 4 / 3 * optimal_max_load


@pytest.mark.parametrize("target_parcels", [400, 200])
def test_shard_count_stays_near_lower_bound_with_many_pools(
    spark, monkeypatch, target_parcels
):
    monkeypatch.setattr(sharding, "TARGET_PARCELS", target_parcels)
    rng = random.Random(0)
    sizes = [
        rng.randint(1, 400) if n % 50 else rng.randint(2000, 9000) for n in range(3000)
    ]
    loads = compute_shard_loads(spark, sizes, capacity=20_000, groups_per_pool=300)
    assert (
        0 < loads.min()
        and loads.max() <= 20_000
        and len(loads) <= 1.03 * sum(sizes) / 20_000 + 1
    )


def test_small_pools_are_packed_hierarchically_with_bounded_task_size(
    spark, monkeypatch
):
    max_pool_sizes = []
    original_map_groups = sharding.map_groups

    def map_groups_spy(pooled_df, *args):
        max_pool_sizes.append(
            max(n for _, n in pooled_df.groupBy("pool").count().collect())
        )
        return original_map_groups(pooled_df, *args)

    monkeypatch.setattr(sharding, "map_groups", map_groups_spy)
    monkeypatch.setattr(sharding, "TARGET_PARCELS", 100)
    sizes = [*random.Random(0).choices(range(1, 20), k=8000), 10**12]
    *other_loads, max_load = sorted(
        compute_shard_loads(spark, sizes, n_shards=4, groups_per_pool=20)
    )
    assert max_load == 10**12 and max(other_loads) < 1.03 * min(other_loads)
    assert len(max_pool_sizes) > 2 and max(max_pool_sizes) <= 200


def test_handles_edge_case_rows_and_skewed_group(spark, tmp_path):
    rows = edge_case_rows() + [(doc_id, "copy") for doc_id in range(100, 400)]
    docs, text = documents(spark, rows), F.col("text")
    sharded_df = assign_shards(docs, text, text_size(text), F.col("doc_id"), n_shards=4)
    assert_rows(sharded_df.drop("shard", "slot"), docs)
    shards = validate_shards(sharded_df.collect(), lambda row: row.text or "")
    assert sorted(shards) == [0, 1, 2, 3]
    for shard_rows in shards.values():
        assert shard_rows == sorted(
            shard_rows, key=lambda row: (row.doc_id is None, row.doc_id or 0)
        )
    write_shards(docs, f"{tmp_path}/shards", n_shards=4)
    assert_rows(spark.read.parquet(f"{tmp_path}/shards"), sharded_df)


def test_handles_empty_input_and_requires_capacity_or_shard_count(spark):
    args = documents(spark, []), F.col("text"), F.lit(1), F.col("doc_id")
    assert assign_shards(*args, n_shards=16).count() == 0
    with pytest.raises(ValueError, match="capacity"):
        assign_shards(*args)


def test_query_produces_sixteen_balanced_shards(spark, sample_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = shard_manifest(spark, sample_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    shards = validate_shards(rows, lambda row: texts[row.doc_id])
    loads = [sum(row.size for row in shards[shard]) for shard in range(16)]
    assert len(shards) == 16 and max(loads) < 1.01 * min(loads)
