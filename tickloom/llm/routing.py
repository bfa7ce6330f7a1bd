"""Multi-hop shuffle of integer records to a large number of destinations, batched into large messages.

With enough destinations, writing one message per destination would degrade to one shuffle row per record. Instead,
each task writes to a bounded number of destination groups, and each subsequent hop splits a group in the same way.
With the default fan-out, a thousand destinations take one hop, a million take two and a billion take three.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.ragged import (
    from_varints,
    row_offsets,
    row_sums,
    find_runs,
    to_varints,
)
from tickloom.llm.tasks import Columns, map_chunks

FAN_OUT = 1024
# `tags` holds the delta-encoded tag of each run of records, `sizes` the run lengths, and `payload` the record values.
MESSAGE_SCHEMA = "destination long, tags binary, sizes binary, payload binary"


class TaggedRecords(NamedTuple):
    """Rows of non-negative ``values``, each with a tag. Tags are run-length encoded when serialized."""

    tags: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class RecordRouter:
    """Routes records of ``width`` values to the zero-based destinations returned by ``address``."""

    address: Callable[[TaggedRecords], np.ndarray]
    n_destinations: int
    width: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A route's fan-out is at least 2.")

    @property
    def group_sizes(self) -> list[int]:
        """The number of destinations that share a message at each hop."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.n_destinations:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def post(self, records: TaggedRecords, hop: int = 0) -> Columns:
        """Serialize records into ``MESSAGE_SCHEMA`` rows for one hop, preserving their order within each message."""
        groups = (self.address(records) // self.group_sizes[hop]).astype(
            np.min_scalar_type(self.n_destinations)
        )
        order = np.argsort(groups, kind="stable")
        groups, tags = groups[order], records.tags[order]
        run_starts, run_sizes = find_runs(groups, tags)
        groups = groups[run_starts]
        tags = tags[run_starts]
        group_starts, n_runs = find_runs(groups)
        tag_deltas = np.diff(tags, prepend=0)
        tag_deltas[group_starts] = tags[group_starts]
        values = np.column_stack(take_columns(records.values, order))
        return {
            "destination": groups[group_starts],
            "tags": to_varints(zigzag_encode(tag_deltas), n_runs),
            "sizes": to_varints(run_sizes, n_runs),
            "payload": to_varints(
                values.ravel(), self.width * row_sums(run_sizes, n_runs)
            ),
        }

    def read(self, messages: pa.RecordBatch) -> TaggedRecords:
        """Deserialize a batch of messages and concatenate their records."""
        tag_deltas, n_runs = from_varints(messages["tags"])
        prefix_sums = row_offsets(zigzag_decode(tag_deltas))
        tags = prefix_sums[1:] - np.repeat(
            prefix_sums[row_offsets(n_runs)[:-1]], n_runs
        )
        values = from_varints(messages["payload"])[0].reshape(-1, self.width)
        return TaggedRecords(
            np.repeat(tags, from_varints(messages["sizes"])[0]), values
        )

    def relay(self, messages: DataFrame) -> DataFrame:
        """Forward first-hop messages until each has a single destination. The caller performs the final shuffle."""
        for hop in range(1, len(self.group_sizes)):
            messages = map_chunks(
                partition_by_destination(messages),
                partial(self._forward, hop),
                MESSAGE_SCHEMA,
                "payload",
            )
        return messages

    def _forward(self, hop: int, messages: pa.RecordBatch) -> Columns:
        return self.post(self.read(messages), hop)


def partition_by_destination(messages: DataFrame) -> DataFrame:
    """Partition and sort messages by destination. Skewed destinations are split across several tasks."""
    return messages.hint("rebalance", "destination").sortWithinPartitions("destination")


def take_columns(values: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Take the given rows from each non-negative column, downcast to the smallest dtype for CPU cache efficiency."""
    min_dtype = np.min_scalar_type(values.max(initial=0))
    return [column.astype(min_dtype).take(indices) for column in values.T]


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """ZigZag-encode signed integers, mapping values near zero to small non-negative codes."""
    return values << 1 ^ values >> 63


def zigzag_decode(codes: np.ndarray) -> np.ndarray:
    return codes >> 1 ^ -(codes & 1)
