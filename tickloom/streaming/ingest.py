"""Streaming ingestion of messages into the CSV logs or directly into the keyed tables."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import FEEDS
from tickloom.functions.clock import to_epoch_ms
from tickloom.plans.load import load_feeds
from tickloom.runtime import run_concurrently
from tickloom.sources.files import exists, read_json
from tickloom.sources.frames import decoded
from tickloom.sources.landing import (
    LOG_FEEDS,
    mark_closed_days_complete,
    write_landing_csv,
)
from tickloom.sources.partitions import partition_day_sql
from tickloom.sources.tables import FeedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import for_each_batch


def capture_frames(
    frames: DataFrame, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Decode a stream of frames and append them exactly once to the nine CSV logs, partitioned by day."""
    checkpoint = f"{landing}/_checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint. Including the query ID prevents overwriting older batches.
        query_id = read_json(batch_df.sparkSession, f"{checkpoint}/metadata")["id"]
        batch_name = f"{query_id[:8]}-{batch_id:08}"
        observed_df, observation = _observe_receive_days(batch_df)
        with decoded(observed_df, FEEDS) as feed_dfs:
            writes = (
                partial(write_landing_csv, feed_dfs[feed], landing, log, batch_name)
                for log, feed in LOG_FEEDS.items()
            )
            run_concurrently(batch_df.sparkSession, *writes)
        mark_closed_days_complete(
            batch_df.sparkSession,
            landing,
            batch_name,
            [day.isoformat() for day in observation.get["days"]],
        )

    return for_each_batch(frames, process_batch, checkpoint, interval)


def is_captured(spark: SparkSession, landing: str) -> bool:
    """Return whether a capture has run on the landing directory, even if it wrote no rows."""
    return exists(spark, f"{landing}/_checkpoint")


def _observe_receive_days(frames: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the receive ``days`` on the first action, even for frames with no feed."""
    observation = Observation()
    days = F.collect_set(F.expr(partition_day_sql("ts_ms"))).alias("days")
    timestamped_df = frames.withColumn("ts_ms", to_epoch_ms(F.col("recv_ts")))
    return timestamped_df.observe(observation, days).drop("ts_ms"), observation


def stream_ingest(
    frames: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Decode a stream of frames into the eight keyed tables, keeping each key's row from the earliest batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with decoded(batch_df, FEEDS) as feed_dfs:
            load_feeds(feed_dfs, warehouse)

    return for_each_batch(
        frames, process_batch, warehouse.path("_checkpoints/ingest"), interval
    )


def stream_dedup(
    rows: DataFrame, table: FeedTable, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of typed rows by key and append them to the table.

    Keys are checked against the table itself, so duplicates may arrive arbitrarily far apart and no state store grows.
    """
    return for_each_batch(
        rows,
        lambda batch_df, _: table.insert_ignore(batch_df),
        f"{table.path}/_checkpoint",
        interval,
    )
