"""Shared helpers for micro-batch jobs.

Spark replays a batch if a job stopped before finishing it. Every handler in this package is
therefore idempotent: it produces the same tables when rerun after a complete or partial attempt.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.runtime import temporary_snapshots


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers at an interval such as ``"30 seconds"`` or, without one, stops once caught up.

    Snapshots created during a batch are removed when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
