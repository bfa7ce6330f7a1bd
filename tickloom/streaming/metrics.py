"""Streams that keep the minute tables equal to a batch build over everything read so far.

There is no watermark, so late rows are never dropped. Each batch recomputes the affected minutes from the
stream's arrival log, and the rolling values that depend on them. Use a separate warehouse for each job.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import METRIC_FEEDS, Feed
from tickloom.plans.metrics import refresh_features_minute, refresh_summary
from tickloom.runtime import map_concurrently
from tickloom.sources.frames import decoded
from tickloom.sources.tables import MinuteSet
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.arrivals import ArrivalLog
from tickloom.streaming.batches import for_each_batch


def merge_rows_into_minute_table(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, is_cached: bool = False
) -> MinuteSet:
    """Merge a batch of one feed's typed rows into its minute table; return the minutes written."""
    arrival_log = ArrivalLog(
        warehouse.spark, warehouse.path(f"arrivals/{feed.name}"), feed
    )
    affected_minutes = arrival_log.absorb(rows, is_cached)
    return refresh_summary(
        warehouse, feed, arrival_log.at(affected_minutes), affected_minutes
    )


def merge_frames_into_minute_tables(
    warehouse: Warehouse, frames: DataFrame
) -> MinuteSet:
    """Merge a batch of frames into the four per-feed minute tables; return the union of the minutes written."""
    with decoded(frames, METRIC_FEEDS) as feed_dfs:
        minute_sets = map_concurrently(
            warehouse.spark,
            lambda feed: merge_rows_into_minute_table(
                warehouse, feed, feed_dfs[feed], True
            ),
            feed_dfs,
        )
    return reduce(or_, minute_sets)


def stream_minute_metrics(
    rows: DataFrame, feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep one feed's minute table up to date from a stream of its typed rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_rows_into_minute_table(warehouse, feed, batch_df)

    return for_each_batch(
        rows,
        process_batch,
        warehouse.path(f"_checkpoints/{feed.name}_minutes"),
        interval,
    )


def stream_features_minute(
    frames: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep all five minute tables up to date from a stream of frames."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_features_minute(
            warehouse, merge_frames_into_minute_tables(warehouse, batch_df)
        )

    return for_each_batch(
        frames, process_batch, warehouse.path("_checkpoints/features_minute"), interval
    )
