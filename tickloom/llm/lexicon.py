"""A sorted key set of any size, stored as range-partitioned transducers built in parallel on the executors."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize
from tickloom.llm.ragged import from_varints, row_offsets, find_runs, to_varints
from tickloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    extended_schema,
    map_batches,
    map_chunks,
    map_group_batches,
)
from tickloom.llm.transducer import Transducer
from tickloom.runtime import union_all

# A shard is closed once its keys total at least this many bytes.
SHARD_BYTES = 1024**2
MAX_BROADCAST_BYTES = 64 * 1024**2
# Counts are shuffled in packed blocks of BLOCK_ORDINALS ordinals.
# One task aggregates a group's block across BLOCK_PARTITIONS input partitions.
BLOCK_ORDINALS, BLOCK_PARTITIONS = 16_384, 64


class KeyCounts(NamedTuple):
    """Key counts for a batch of texts: ``keys[codes[i]]`` occurs ``counts[i]`` times in row ``rows[i]``'s group."""

    keys: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class _ShardIndex(NamedTuple):
    """Range index holding each shard's ID, first key and first ordinal, in key order."""

    shards: np.ndarray
    first_keys: list[bytes]
    first_ordinals: np.ndarray

    def deal(self, keys: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Partition keys by shard range. Yields each matching shard's position and its key indices, sorted by key."""
        order = pc.sort_indices(keys).to_numpy()
        boundaries = [
            bisect_left(order, first_key, key=lambda i: keys[i].as_py())
            for first_key in self.first_keys[1:]
        ]
        return (
            (position, indices)
            for position, indices in enumerate(
                np.split(order, boundaries)[: len(self.shards)]
            )
            if len(indices)
        )


@dataclass(frozen=True)
class Lexicon:
    """A table of ``shard, transducer``. Only the shard index is collected, with one entry per megabyte of keys."""

    shards: DataFrame
    directory: _ShardIndex
    n_bytes: int

    @classmethod
    def build(cls, keys: DataFrame) -> "Lexicon":
        """Build a lexicon from a binary ``key`` column of distinct values, assigning 0-based ordinals in byte order."""
        schema = "first_key binary, n_keys long, transducer binary"
        transducers = map_batches(
            keys.select("key").orderBy("key"),
            partial(_build_shards, SHARD_BYTES),
            schema,
        )
        shards = materialize(
            transducers.withColumn("shard", F.monotonically_increasing_id())
        )
        metadata = shards.select(
            "shard", "first_key", "n_keys", F.length("transducer").alias("n_bytes")
        )
        ids, first_keys, n_keys, n_bytes = metadata.toArrow().sort_by("shard").columns
        shard_index = _ShardIndex(
            ids.to_numpy(), first_keys.to_pylist(), row_offsets(n_keys.to_numpy())[:-1]
        )
        return cls(
            shards.select("shard", "transducer"), shard_index, sum(n_bytes.to_pylist())
        )

    def recount(
        self, texts: DataFrame, count_keys: Callable[[pa.RecordBatch], KeyCounts]
    ) -> DataFrame:
        """Count the keys that ``count_keys`` extracts from ``text``, keeping only those in the lexicon.

        Returns the ``count`` of each ``ordinal``, grouped by the table's other columns. If the transducers fit within
        the broadcast limit, they are broadcast to avoid shuffling keys. Otherwise, keys are shuffled to their shards.
        """
        groups = texts.drop("text")
        sc = texts.sparkSession.sparkContext
        count_schema = extended_schema(groups, "count long, ordinal long")
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            transducers = sc.broadcast(
                self.shards.toArrow().sort_by("shard")["transducer"].to_pylist()
            )
            kernel = partial(
                _count_keys_locally,
                self.directory,
                transducers,
                count_keys,
                BLOCK_ORDINALS,
            )
            block_schema = extended_schema(groups, "block long, packed binary")
            blocks = map_chunks(texts, kernel, block_schema, max_bytes=BATCH_BYTES)
            blocks = blocks.withColumn(
                "share", F.floor(F.spark_partition_id() / BLOCK_PARTITIONS)
            )
            group_cols = [*groups.columns, "block", "share"]
            counts = map_group_batches(
                blocks,
                group_cols,
                partial(_sum_block_counts, BLOCK_ORDINALS),
                count_schema,
            )
        else:
            routed_schema = extended_schema(
                groups, "count long, key binary, shard long"
            )
            key_counts = map_chunks(
                texts,
                partial(_route_keys, self.directory, count_keys),
                routed_schema,
                max_bytes=BATCH_BYTES,
            )
            key_counts = key_counts.groupBy(*groups.columns, "key", "shard").agg(
                F.sum("count").alias("count")
            )
            counts = self._at_shards(key_counts, _lookup_ordinals, count_schema).filter(
                "ordinal >= 0"
            )
        return counts.groupBy(*groups.columns, "ordinal").agg(
            F.sum("count").alias("count")
        )

    def spell(self, rows: DataFrame) -> DataFrame:
        """Add a ``key`` column by looking up each row's ``ordinal``."""
        routed = map_batches(
            rows,
            partial(_route_ordinals, self.directory),
            extended_schema(rows, "shard long"),
        )
        return self._at_shards(
            routed, _lookup_keys, extended_schema(rows, "key binary")
        )

    def _at_shards(
        self,
        rows: DataFrame,
        kernel: Callable[[Transducer, int, pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Partition rows by ``shard`` and call ``kernel`` per batch with that shard's transducer and first ordinal."""
        combined = union_all([rows, self.shards]).repartition("shard")
        combined = combined.sortWithinPartitions("shard", F.col("transducer").isNull())
        return map_batches(
            combined, partial(_map_shards, self.directory, kernel), schema
        )


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    keys = (key for batch in batches for key in batch["key"].to_pylist())
    for first_key in keys:
        shard_keys, size = [first_key], len(first_key)
        while size < shard_bytes and (key := next(keys, None)) is not None:
            shard_keys.append(key)
            size += len(key)
        yield {
            "first_key": [first_key],
            "n_keys": [len(shard_keys)],
            "transducer": [Transducer.build(shard_keys).to_bytes()],
        }


def _take_rows(batch: pa.RecordBatch, rows: np.ndarray, but: str) -> Columns:
    return {name: batch[name].take(rows) for name in batch.schema.names if name != but}


def _count_keys_locally(
    shard_index: _ShardIndex,
    transducers: Broadcast,
    count_keys: Callable,
    block_size: int,
    chunk: pa.RecordBatch,
) -> Columns:
    """Return one row per group and block, packing each matched key's offset within the block and its count."""
    keys, codes, rows, counts = count_keys(chunk)
    ordinals = np.full(len(keys), -1)
    for position, indices in shard_index.deal(keys):
        local_ordinals = Transducer.from_bytes(transducers.value[position]).ordinals(
            keys.take(indices)
        )
        ordinals[indices] = np.where(
            local_ordinals < 0,
            local_ordinals,
            local_ordinals + shard_index.first_ordinals[position],
        )
    blocks, offsets = (per_key[codes] for per_key in np.divmod(ordinals, block_size))
    group_keys = rows << 32 | blocks
    matched = np.flatnonzero(blocks >= 0)
    order = matched[np.argsort(group_keys[matched])]
    starts, sizes = find_runs(group_keys[order])
    packed = to_varints(
        np.column_stack([offsets[order], counts[order]]).ravel(), 2 * sizes
    )
    return {
        **_take_rows(chunk, rows[order[starts]], but="text"),
        "block": blocks[order[starts]],
        "packed": packed,
    }


def _sum_block_counts(block_size: int, batches: Iterator[pa.RecordBatch]) -> Columns:
    totals = np.zeros(block_size, np.int64)
    for batch in batches:
        np.add.at(totals, *from_varints(batch["packed"])[0].reshape(-1, 2).T)
    offsets = np.flatnonzero(totals)
    group = _take_rows(batch, np.zeros_like(offsets), but="packed")
    return {
        **group,
        "count": totals[offsets],
        "ordinal": batch["block"][0].as_py() * block_size + offsets,
    }


def _route_keys(
    shard_index: _ShardIndex, count_keys: Callable, chunk: pa.RecordBatch
) -> Columns:
    keys, codes, rows, counts = count_keys(chunk)
    shard_ids = np.empty(len(keys), np.int64)
    for position, indices in shard_index.deal(keys):
        shard_ids[indices] = shard_index.shards[position]
    return {
        **_take_rows(chunk, rows, but="text"),
        "count": counts,
        "key": keys.take(codes),
        "shard": shard_ids[codes],
    }


def _route_ordinals(
    shard_index: _ShardIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        positions = (
            shard_index.first_ordinals.searchsorted(
                batch["ordinal"].to_numpy(), "right"
            )
            - 1
        )
        yield batch.append_column("shard", pa.array(shard_index.shards[positions]))


def _map_shards(
    shard_index: _ShardIndex, kernel: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, size in zip(*find_runs(shard_ids)):
            rows = batch.slice(start, size)
            if serialized := rows["transducer"][0].as_py():
                first_ordinal = int(
                    shard_index.first_ordinals[
                        shard_index.shards.searchsorted(shard_ids[start])
                    ]
                )
                transducer = Transducer.from_bytes(serialized)
                rows = rows.slice(1)
            yield kernel(transducer, first_ordinal, rows)


def _lookup_ordinals(
    transducer: Transducer, first_ordinal: int, rows: pa.RecordBatch
) -> Columns:
    local_ordinals = transducer.ordinals(rows["key"])
    return rows.append_column(
        "ordinal",
        pa.array(
            np.where(local_ordinals < 0, local_ordinals, local_ordinals + first_ordinal)
        ),
    )


def _lookup_keys(
    transducer: Transducer, first_ordinal: int, rows: pa.RecordBatch
) -> Columns:
    ordinals = rows["ordinal"].dictionary_encode()
    keys = [
        transducer.spell(ordinal - first_ordinal)
        for ordinal in ordinals.dictionary.to_pylist()
    ]
    return rows.append_column("key", pa.array(keys, pa.binary()).take(ordinals.indices))
