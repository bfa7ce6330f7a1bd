"""Group near-duplicate documents: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

Documents with the same shingle set become one node, and nodes that share a band key share a bucket. Candidate pairs are
never materialized as rows. Instead, nodes are assigned to tiles of bounded size, where a task compares those that share
a bucket and are not yet connected, and emits only a spanning forest. There are two passes:

1. Each node is assigned to one tile, along with the anchor (lowest node id) of each of its buckets. This is linear and
   resolves almost all buckets.
2. A bucket that still has several components, and was spread over several tiles, is re-tiled so that every node outside
   its largest component shares a tile with every other node. No candidate pair is missed, however large the bucket.

Pages generated from one template collide in the same buckets without being near-duplicates. Before the second pass,
such buckets are split by an exact prefix filter on their nodes' rarest shingles, to avoid an all-pairs comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm.components import UnionFind, connected_components
from tickloom.llm.frames import (
    select_id_and_text,
    skew_join,
    row_key,
    document_join_condition,
    materialize,
    num_splits,
    exclude_documents,
)
from tickloom.llm.ragged import (
    from_binary,
    row_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_list,
)
from tickloom.llm.superminhash import SimilarityConfig, shingle_sets, compute_signatures
from tickloom.llm.tasks import Columns, map_chunks, map_groups
from tickloom.runtime import broadcast_if_small, temporary_snapshots

# A tile holds up to two blocks of about this many shingles.
BLOCK_SHINGLES = 500_000
# A node's weight is its shingle count plus this overhead, which also bounds the number of nodes per block.
_NODE_OVERHEAD = 250
# A bucket is oversized (``crowded``) if more than this many nodes are outside its largest component.
CROWD_NODES = 256


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, row_key`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Similar documents are linked, and
    ``component_id`` is the minimum id in the connected component. Exactly one row per component is kept, with that id.

    A null, empty or blank text has no shingles, matches nothing and is kept. Rows with null or duplicate ids are
    treated as ordinary documents, and null ids sort last. Texts are never truncated and take eight bytes per word.
    The result does not depend on ``block_shingles``.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    schema = (
        "doc_id long, row_key long, n_shingles long, digest binary, bands array<long>"
    )
    signatures = map_chunks(
        texts.withColumn("row_key", row_key()),
        partial(_compute_signatures, similarity),
        schema,
    )
    with temporary_snapshots() as keep:
        signatures = materialize(
            signatures.withColumn("node", F.monotonically_increasing_id())
        )
        sort_keys = [
            F.col("doc_id").isNull().alias("nameless"),
            "doc_id",
            "row_key",
            "node",
        ]
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min(F.struct(*sort_keys, "n_shingles", "bands")).alias("first"),
            _row_count(),
        )
        nodes = materialize(nodes.select("digest", "n_rows", "first.*"))

        components = _find_components(texts, nodes, similarity, block_shingles)
        labelled = materialize(_with_components(nodes.drop("bands"), components))
        canonical = materialize(
            labelled.groupBy("component").agg(
                F.min(F.struct(*sort_keys)).alias("leader"), _row_count()
            )
        )
        digest_lookup = _join_group_info(
            labelled.withColumnRenamed("n_rows", "n_copies"), canonical, "component"
        )
        digest_lookup = materialize(
            digest_lookup.select("digest", "leader", F.col("n_copies").alias("n_rows"))
        )
        joined = _join_group_info(signatures.drop("bands"), digest_lookup, "digest")
        component_id = F.coalesce("leader.doc_id", "doc_id").alias("component_id")
        is_kept = (F.coalesce("leader.node", "node") == F.col("node")).alias("kept")
        return keep(
            materialize(
                joined.select("doc_id", "n_shingles", component_id, is_kept, "row_key")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    labelled = find_near_duplicates(docs, similarity, id_col, text_col)
    deduplicated = exclude_documents(
        docs, labelled.filter("NOT kept"), id_col, text_col
    )
    # A kept row is also excluded if a dropped row has the same id and text, so restore one copy.
    key_flags = labelled.groupBy("doc_id", "row_key").agg(
        (F.max("kept") & ~F.min("kept")).alias("repeated")
    )
    duplicate_keys = (
        key_flags.filter("repeated").drop("repeated").toDF("doc_id", "row_key")
    )
    if not (n_duplicate_keys := duplicate_keys.count()):
        return deduplicated
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    copies = docs.join(
        duplicate_keys, document_join_condition(docs, duplicate_keys, id_col, text_col)
    )
    restored = copies.groupBy(duplicate_keys.doc_id, duplicate_keys.row_key).agg(
        F.any_value(F.struct(docs["*"])).alias("row")
    )
    return deduplicated.union(restored.select("row.*"))


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``node, component`` for the nodes that have at least one near-duplicate."""
    weight = (F.col("n_shingles") + _NODE_OVERHEAD).alias("weight")
    banded = nodes.select("node", weight, F.explode("bands").alias("bucket"))
    buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), _row_count())
        .filter("n_rows > 1")
    )
    members = materialize(
        _join_group_info(banded, buckets, "bucket").filter("anchor IS NOT NULL")
    )
    sets = _build_candidate_shingle_sets(
        texts, nodes.join(members.select("node").distinct(), "node"), similarity
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        return materialize(
            map_groups(
                assignments.join(sets, "node"),
                ["tile"],
                partial(_verify_candidates, similarity),
                "a long, b long",
            )
        )

    initial_tiles = materialize(_assign_initial_tiles(members, block_shingles))
    assignments = initial_tiles.select(
        "tile", F.explode(F.array_append("anchors", F.col("node"))).alias("node")
    ).distinct()
    components = connected_components(
        verify_tiles(assignments.withColumn("component", F.col("node")))
    )

    labelled_members = _with_components(
        members.join(initial_tiles.select("node", "tile"), "node", "left"), components
    )
    unresolved = materialize(
        _find_unresolved_members(materialize(labelled_members), block_shingles)
    )
    if not (
        oversized := unresolved.filter("crowded").select(labelled_members.columns)
    ).isEmpty():
        prefix_groups = _prefix_filter_groups(
            sets.join(oversized.select("node").distinct(), "node"), similarity
        )
        rebucketed = materialize(
            oversized.join(prefix_groups, "node")
            .withColumn("bucket", F.xxhash64("bucket", "circle"))
            .drop("circle")
        )
        unresolved = unresolved.filter("NOT crowded").unionByName(
            _find_unresolved_members(rebucketed, block_shingles)
        )
    assignments = materialize(_remaining_seats(unresolved))
    if assignments.isEmpty() or (edges := verify_tiles(assignments)).isEmpty():
        return components
    return connected_components(edges.union(components))


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _join_group_info(nodes: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join group attributes to each node, using a skew join because one group may hold a large share of all nodes."""
    return skew_join(nodes, groups, key, F.col("node"), "n_rows").drop("n_rows")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, bands, shingles``. Sets are larger than their texts, so they are recomputed for candidates only."""
    candidates = materialize(candidates.select("node", "doc_id", "row_key", "bands"))
    keys = broadcast_if_small(candidates.drop("bands"), candidates.count())
    candidate_texts = texts.join(
        keys, document_join_condition(texts, keys, "doc_id", "text")
    ).select("node", "text")
    sets = map_chunks(
        candidate_texts,
        partial(_compute_shingle_sets, similarity),
        "node long, shingles binary",
    ).dropDuplicates(["node"])
    return materialize(sets.join(candidates.select("node", "bands"), "node"))


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _assign_initial_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return first-pass ``node, anchors, tile``. Nodes with the same lowest anchor share as few tiles as possible."""
    node_anchors = (
        members.filter("node != anchor")
        .groupBy("node", "weight")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    node_anchors = materialize(node_anchors.withColumn("home", F.array_min("anchors")))
    loads = materialize(
        node_anchors.groupBy("home").agg(
            F.sum(F.col("weight") * F.size("anchors")).alias("load"), _row_count()
        )
    )
    tile = F.xxhash64("home", _block(num_splits(F.col("load"), block_shingles)))
    return _join_group_info(node_anchors, loads, "home").select(
        "node", "anchors", tile.alias("tile")
    )


def _prefix_filter_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, circle``, where similar nodes share the group id ``circle``. Omitted nodes match no other.

    With shingles ordered rarest first, two similar sets overlap enough that their first shared shingle is in a short
    prefix of both. The groups are the connected components of nodes that share a prefix shingle.
    """
    exploded = map_chunks(
        sets.select("node", "shingles"),
        _explode_shingles,
        "node long, size int, shingle long",
        "shingles",
    )
    counts = materialize(
        exploded.groupBy("shingle").agg(_row_count()).filter("n_rows > 1")
    )
    counted = skew_join(exploded, counts, "shingle", F.col("node"), "n_rows").filter(
        "n_rows IS NOT NULL"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n_rows"), "shingle")
    )
    in_prefix = 100 * F.col("commonness").cast("long") >= similarity.percent * F.col(
        "size"
    ).cast("long")
    prefixes = materialize(
        counted.withColumn("commonness", frequency_rank)
        .filter(in_prefix)
        .select("node", "shingle")
    )
    anchors = materialize(
        prefixes.groupBy("shingle").agg(F.min("node").alias("first"), _row_count())
    )
    edges = (
        _join_group_info(prefixes, anchors, "shingle")
        .filter("node != first")
        .select("node", "first")
        .distinct()
    )
    return connected_components(materialize(edges.toDF("a", "b"))).toDF(
        "node", "circle"
    )


def _find_unresolved_members(
    labelled_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the members of the buckets that need a second pass, joined with their bucket's statistics."""
    assigned_tile = F.when(F.col("node") != F.col("anchor"), F.col("tile"))
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        F.min(assigned_tile).alias("low"),
        F.max(assigned_tile).alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("company"),
        _row_count(),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
        (F.sum("n_rows") - F.max("n_rows") > CROWD_NODES).alias("crowded"),
        F.bit_xor("company").alias("company"),
        F.max(F.struct("weight", "component")).component.alias("largest"),
        num_splits(F.max("weight"), block_shingles).alias("n_inner"),
        num_splits(F.sum("weight") - F.max("weight"), block_shingles).alias("n_outer"),
        F.sum("n_rows").alias("n_rows"),
    )
    return _join_group_info(
        labelled_members, materialize(bucket_stats.filter("unsettled")), "bucket"
    ).filter("unsettled")


def _remaining_seats(unsettled: DataFrame) -> DataFrame:
    """Return second-pass ``tile, node, component`` assignments. Buckets with the same nodes share their tiles."""
    # Blocks of the largest component have negative ids and don't need to be compared with each other.
    in_largest = F.col("component") == F.col("largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    block_id = F.when(in_largest, -1 - _block(n_inner)).otherwise(_block(n_outer))
    other_blocks = F.array_remove(
        F.sequence(F.when(in_largest, 0).otherwise(-n_inner), n_outer - 1), block_id
    )
    exploded = unsettled.withColumn("other", F.explode(other_blocks))
    tile = F.xxhash64(
        "company", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return exploded.select(tile.alias("tile"), "node", "component").distinct()


def _compute_signatures(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles, sizes = shingle_sets(chunk["text"], similarity.shingle_words)
    keys = similarity.band_keys(
        compute_signatures(shingles, sizes, similarity.signature_size)
    )
    return {
        "doc_id": chunk["doc_id"],
        "row_key": chunk["row_key"],
        "n_shingles": sizes,
        "digest": [
            xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, np.cumsum(sizes)[:-1])
        ],
        "bands": to_list(keys.ravel(), np.full(len(sizes), similarity.n_bands)),
    }


def _compute_shingle_sets(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> Columns:
    return {
        "node": chunk["node"],
        "shingles": to_binary(*shingle_sets(chunk["text"], similarity.shingle_words)),
    }


def _explode_shingles(chunk: pa.RecordBatch) -> Columns:
    shingles, sizes = from_binary(chunk["shingles"], np.int64)
    return {
        "node": chunk["node"].take(row_indices(sizes)),
        "size": np.repeat(sizes, sizes),
        "shingle": shingles,
    }


def _verify_candidates(similarity: SimilarityConfig, tile: pa.RecordBatch) -> Columns:
    """Verify the tile's candidate pairs by exact Jaccard similarity and return a spanning forest of its components."""
    component_ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    shingles, sizes = from_binary(tile["shingles"], np.uint64)
    distinct, codes = np.unique(shingles, return_inverse=True)
    starts = row_offsets(sizes)
    in_node = np.zeros(len(distinct), bool)
    union_find = UnionFind(len(component_ids))
    for node, size in enumerate(sizes[:-1].tolist()):
        roots = union_find.find(labels[node:])
        candidates = node + np.flatnonzero(roots != roots[0])
        candidates = candidates[
            100 * np.minimum(sizes[candidates], size)
            >= similarity.percent * np.maximum(sizes[candidates], size)
        ]
        candidates = candidates[(bands[candidates] == bands[node]).any(axis=1)]
        if not len(candidates):
            continue
        node_codes = codes[starts[node] : starts[node + 1]]
        in_node[node_codes] = True
        n_shared = row_sums(
            in_node[codes[concat_ranges(starts[candidates], sizes[candidates])]],
            sizes[candidates],
        )
        in_node[node_codes] = False
        matches = candidates[
            100 * n_shared >= similarity.percent * (size + sizes[candidates] - n_shared)
        ]
        union_find.union(np.full(len(matches), labels[node]), labels[matches])
    roots = component_ids[union_find.find(np.arange(len(component_ids)))]
    return {
        "a": component_ids[roots != component_ids],
        "b": roots[roots != component_ids],
    }
