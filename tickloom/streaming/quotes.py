"""Live tables from a stream of quotes: latest prices, forward labels and data gaps."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import BOOK_TICKER
from tickloom.functions.clock import MINUTE_MS
from tickloom.operators.labels import next_minute_labels
from tickloom.operators.series import MINUTE_KEY, with_lookback
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import snapshot, union_all
from tickloom.sources.tables import MinuteSet, MinuteTable, SymbolTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import for_each_batch
from tickloom.streaming.metrics import merge_rows_into_minute_table

_GAP_SCHEMA = "from_ts_ms bigint, to_ts_ms bigint, silent_ms bigint"


def latest_quotes_table(warehouse: Warehouse) -> SymbolTable:
    value_schema = (
        "order_book_update_id bigint, ts_ms bigint, best_bid double, bid_qty double, "
        "best_ask double, ask_qty double, mid double"
    )
    return warehouse.symbol_table("latest_quotes", value_schema)


def stream_latest_quotes(
    quotes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest quote for each symbol.

    Quotes are taken from the stored minute closes: if the latest quote turns out to be a redelivery of an
    old one, the previous quote must be restored.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_minutes = merge_rows_into_minute_table(
            warehouse, BOOK_TICKER, batch_df
        )
        closes, _ = warehouse.minute_table("spreads").around(
            affected_minutes, before=1, after=1
        )
        table = latest_quotes_table(warehouse)
        affected_keys = affected_minutes.members.toDF("symbol", "touched_ms")
        minutes = union_all(
            [closes.withColumnRenamed("src_ts_ms", "ts_ms"), affected_keys]
        )
        # A symbol's latest quote is unchanged if it has a close after its affected minutes.
        latest = minutes.groupBy("symbol").agg(
            F.max_by(F.struct(*table.columns), "bucket_ms").alias("quote"),
            (F.max("bucket_ms") > F.max("touched_ms"))
            .eqNullSafe(True)
            .alias("unchanged"),
        )
        changed = latest.filter("NOT unchanged")
        table.replace(changed, changed.dropna(subset="quote").select("quote.*"))

    return for_each_batch(
        quotes, process_batch, warehouse.path("_checkpoints/latest_quotes"), interval
    )


def forward_labels_table(warehouse: Warehouse) -> MinuteTable:
    return warehouse.minute_table(
        "forward_labels", "mid double, future_mid double, direction tinyint"
    )


def stream_forward_labels(
    quotes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Label each minute using the 30 seconds after its end, and correct the label as more quotes arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_minutes = merge_rows_into_minute_table(
            warehouse, BOOK_TICKER, batch_df
        )
        stale_minutes = MinuteSet.of(
            affected_minutes.shifted(-1), affected_minutes.members
        )
        closes = warehouse.minute_table("spreads").at(
            MinuteSet.of(stale_minutes.members, affected_minutes.shifted(1))
        )
        forward_labels_table(warehouse).revise(
            stale_minutes, stale_minutes.select(next_minute_labels(closes))
        )

    return for_each_batch(
        quotes, process_batch, warehouse.path("_checkpoints/forward_labels"), interval
    )


class GapMonitor:
    """Tracks gaps of more than a minute in each symbol's data.

    Such a gap cannot fit inside one minute bucket, so each minute's first and last timestamps are the only state
    needed. ``ended`` stores each closed gap under the minute in which it ended. ``ongoing`` stores every
    symbol's time since its last row, measured against the latest row of any symbol.
    """

    def __init__(self, warehouse: Warehouse):
        self.activity = warehouse.minute_table(
            "activity", "first_ts_ms bigint, last_ts_ms bigint"
        )
        self.ended = warehouse.minute_table("ended_silences", _GAP_SCHEMA)
        self.ongoing = warehouse.symbol_table("ongoing_silences", _GAP_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        """Record every row with a non-null symbol as activity. A late row splits or removes the gap it falls in."""
        events = with_receive_time(batch_df.filter(F.col("symbol").isNotNull())).select(
            *MINUTE_KEY,
            F.col("ts_ms").alias("first_ts_ms"),
            F.col("ts_ms").alias("last_ts_ms")
        )
        minutes = MinuteSet.of(events)
        bounds = F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias(
            "last_ts_ms"
        )
        self.activity.replace(
            minutes,
            events.unionByName(self.activity.at(minutes))
            .groupBy(*MINUTE_KEY)
            .agg(*bounds),
        )
        recent_activity, _ = self.activity.around(minutes, before=1, after=1)
        self._update_ended(recent_activity)
        self._update_ongoing(recent_activity)

    def read(self) -> DataFrame:
        """Return all gaps; ``to_ts_ms`` is null for ongoing ones."""
        return (
            self.ended.read()
            .drop("bucket_ms")
            .unionByName(self.ongoing.read().filter(_exceeds_gap_threshold()))
        )

    def _update_ended(self, recent_activity: DataFrame) -> None:
        def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
            start = F.lag("last_ts_ms").over(window)
            end = F.col("first_ts_ms")
            return {"from_ts_ms": start, "to_ts_ms": end, "silent_ms": end - start}

        needs_update = ~F.col("settled")
        gaps = with_lookback(recent_activity, 1, build_gap_columns).filter(needs_update)
        self.ended.replace(
            MinuteSet.of(recent_activity.filter(needs_update)),
            gaps.filter(_exceeds_gap_threshold()),
        )

    def _update_ongoing(self, recent_activity: DataFrame) -> None:
        timestamps = (
            self.ongoing.read()
            .select("symbol", "from_ts_ms")
            .union(recent_activity.select("symbol", "last_ts_ms"))
        )
        last_seen = snapshot(
            timestamps.groupBy("symbol").agg(F.max("from_ts_ms").alias("from_ts_ms"))
        )
        max_ts_ms = last_seen.agg(F.max("from_ts_ms")).scalar()
        gap_columns = {
            "to_ts_ms": F.lit(None).cast("bigint"),
            "silent_ms": max_ts_ms - F.col("from_ts_ms"),
        }
        self.ongoing.replace(last_seen, last_seen.withColumns(gap_columns))


def _exceeds_gap_threshold() -> Column:
    return F.col("silent_ms") > MINUTE_MS


def stream_gaps(
    rows: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep the tables of a ``GapMonitor`` up to date from a stream of any feed's typed rows."""
    monitor = GapMonitor(warehouse)
    checkpoint = warehouse.path("_checkpoints/silences")
    return for_each_batch(
        rows, lambda batch_df, _: monitor.absorb(batch_df), checkpoint, interval
    )
