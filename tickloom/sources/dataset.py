"""Readers for captured data that has not been loaded into keyed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import RECEIVE_TIMESTAMP_FIELDS, TICKER, TRADE, Feed
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.operators.ticks import valid_ticks
from tickloom.sources.files import stream_files
from tickloom.sources.frames import read_frames
from tickloom.sources.landing import parse_numbered_lines

LINE_SCHEMA = "file_id bigint, line_no bigint, log_name string, line_text string"


@dataclass(frozen=True)
class Dataset:
    """A folder with up to three segments of a capture, each stored as a Parquet file or folder.

    * ``raw_frames.parquet``: raw messages as received.
    * ``landing_lines.parquet``: CSV log lines with line numbers.
    * ``stage_<feed>.parquet``: typed rows, before deduplication and constraint checks.

    The optional ``trade_batches.parquet`` holds a second collector's capture of the staged trades.
    """

    spark: SparkSession
    folder: str

    @property
    def frames_path(self) -> str:
        return f"{self.folder}/raw_frames.parquet"

    def staged_path(self, feed: Feed) -> str:
        return f"{self.folder}/stage_{feed.name}.parquet"

    def frames(self) -> DataFrame:
        return read_frames(self.spark, self.frames_path)

    def frame_stream(self) -> DataFrame:
        return read_frames(self.spark, self.frames_path, streaming=True)

    def landed(self) -> DataFrame:
        """Read the landing log lines and parse them into records."""
        return parse_numbered_lines(
            self.spark.read.schema(LINE_SCHEMA).parquet(
                f"{self.folder}/landing_lines.parquet"
            )
        )

    def staged(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.schema).parquet(self.staged_path(feed))

    def second_trades(self) -> DataFrame:
        """Read the second collector's trades, each with its delivery ``batch_no``."""
        reader = self.spark.read.schema(f"batch_no bigint, {TRADE.schema}")
        return reader.parquet(f"{self.folder}/trade_batches.parquet")

    def staged_stream(self, feed: Feed) -> DataFrame:
        return stream_files(self.spark, self.staged_path(feed), feed.schema)

    def keyed(self, feed: Feed) -> DataFrame:
        """Deduplicate the staged feed, returning the rows that a load would store."""
        return deduplicate_by_arrival(self.staged(feed), feed)

    def ticks(self, feed: Feed) -> DataFrame:
        """Return the valid ticks from the deduplicated staged feed."""
        staged = self.staged(feed)
        if feed is TICKER:
            # Prune columns after last_price: metrics do not read them, and the ties they break do not affect results.
            leading_cols = feed.columns[: feed.columns.index("last_price") + 1]
            staged = staged.select(
                *leading_cols, *(field.name for field in RECEIVE_TIMESTAMP_FIELDS)
            )
        return valid_ticks(deduplicate_by_arrival(staged, feed), feed)
