"""Append-only per-minute trade totals, emitted exactly once, for consumers that cannot handle corrections.

A minute closes after the first delivery with a trade, of any symbol, at least the allowed lateness past its end.
Trades for that minute in later deliveries go to a side table, so none is lost or counted twice.
``tickloom.streaming.metrics`` updates its minutes instead.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import TRADE, Field
from tickloom.functions.clock import MINUTE_MS, SECOND_MS, receive_ms, time_bucket
from tickloom.functions.values import safe_div
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.operators.series import (
    MINUTE_KEY,
    MINUTE_SERIES,
    SeriesSpec,
    minute_series,
    running_min,
)
from tickloom.operators.ticks import is_valid_trade, with_receive_time
from tickloom.runtime import (
    snapshot_with_metrics,
    snapshot,
    run_concurrently,
    union_all,
)
from tickloom.sources.files import exists, read_latest_json, read_json, write_json
from tickloom.sources.partitions import DAILY, UNDIVIDED, ParquetTable
from tickloom.sources.tables import FeedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import for_each_batch
from tickloom.streaming.deliveries import DeliveryBuffer

ALLOWED_LATENESS_S = 120
_WINDOW_BASE_SCHEMA = "symbol string, bucket_ms bigint, n_trades bigint, qty_sum double"
_CLOSED_WINDOW_SCHEMA = f"{_WINDOW_BASE_SCHEMA}, vwap double, first_ts_ms bigint, last_ts_ms bigint, closed_batch bigint"
_OPEN_WINDOW_SCHEMA = f"{_WINDOW_BASE_SCHEMA}, turnover double, first_ts_ms bigint, last_ts_ms bigint, batch_id bigint"
# Maps each running aggregate to its per-trade SQL expression and the function that merges partial values.
_RUNNING_AGGREGATES = {
    "n_trades": ("1L", F.sum),
    "qty_sum": ("quantity", F.sum),
    "turnover": ("price * quantity", F.sum),
    "first_ts_ms": ("ts_ms", F.min),
    "last_ts_ms": ("ts_ms", F.max),
}
# Trades carry the ID of their first micro-batch, so a replay can distinguish its own trades from earlier ones.
_SEEN_TRADES_FEED = replace(
    TRADE, payload=(*TRADE.payload, Field("batch_id", "bigint"))
)
_INITIAL_WATERMARK = -(2**62)


class TradeWindows:
    """Maintains the append-only ``totals`` of closed minutes, the ``late`` trades, and the aggregation state.

    ``open`` holds one row of running totals for each open symbol-minute, so closing a minute reads no trades. ``seen``
    is used only for deduplication, and ``closings`` records which delivery advanced the watermark to which time.
    State is saved per micro-batch ID, and a replay starts from the previous batch's state.
    """

    def __init__(self, warehouse: Warehouse, lateness_s: int = ALLOWED_LATENESS_S):
        if lateness_s < 0:
            raise ValueError(
                f"The allowed lateness must not be negative, not {lateness_s}."
            )
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.lateness_ms = lateness_s * SECOND_MS
        table = partial(ParquetTable, self.spark)
        path = warehouse.path
        self.seen = FeedTable(self.spark, path("seen_trades"), _SEEN_TRADES_FEED)
        self.late = FeedTable(self.spark, path("late_trades"), TRADE)
        self.totals = table(
            path("closed_minutes"), _CLOSED_WINDOW_SCHEMA, "bucket_ms", MINUTE_KEY
        )
        self.open = table(
            path("open_minutes"),
            _OPEN_WINDOW_SCHEMA,
            "0",
            MINUTE_KEY,
            UNDIVIDED,
            warehouse.grace_s,
        )
        self.closings = table(
            path("closings"),
            "closed_ms bigint, batch_no bigint",
            "closed_ms",
            ["closed_ms"],
            DAILY,
        )
        self.deliveries = DeliveryBuffer(self.spark, path("deliveries"), self.absorb)
        self._progress = path("_progress")
        self._end = path("_end.json")

    def absorb(self, trades: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of complete deliveries as if they arrived one at a time in ascending ``batch_no``.

        Without that column, the micro-batch is treated as a single delivery numbered ``batch_id``.
        """
        emitted_ms = self._closed_ms(self._progress_after(batch_id - 1))
        prev_watermark_ms = max(emitted_ms, self._closed_ms(self._end))
        valid_ts_ms = F.when(is_valid_trade(), receive_ms(F.col("recv_unix")))
        new_trades, bounds = snapshot_with_metrics(
            self._fresh(trades, batch_id), F.min(valid_ts_ms), F.max(valid_ts_ms)
        )
        min_ts_ms, max_ts_ms = (
            prev_watermark_ms if time_ms is None else time_ms for time_ms in bounds
        )
        watermark_ms = max(
            (max_ts_ms - self.lateness_ms) // MINUTE_MS * MINUTE_MS, prev_watermark_ms
        )

        valid_trades = with_receive_time(new_trades.filter(is_valid_trade()))
        watermark_col = time_bucket(F.col("ts_ms") - self.lateness_ms).alias(
            "closed_ms"
        )
        watermarks = (
            valid_trades.groupBy(watermark_col)
            .agg(F.min("batch_no").alias("batch_no"))
            .filter(F.col("closed_ms") > prev_watermark_ms)
        )
        prev_state = self._open_after(batch_id - 1)
        partials = union_all(
            [
                valid_trades.withColumns(
                    {
                        name: F.expr(expr)
                        for name, (expr, _) in _RUNNING_AGGREGATES.items()
                    }
                ),
                prev_state,
            ]
        )
        partials = _with_closing_batch(
            partials,
            watermarks,
            minute_series(max_ts_ms - min_ts_ms, max_ts_ms - min_ts_ms),
        )
        is_late = (F.col("ts_ms") < prev_watermark_ms) | (
            F.col("batch_no") > F.col("closer")
        )
        partials, (n_late,) = snapshot_with_metrics(
            partials.withColumn("late", is_late.eqNullSafe(True)), F.count_if("late")
        )
        agg_exprs = (
            agg_func(name).alias(name)
            for name, (_, agg_func) in _RUNNING_AGGREGATES.items()
        )
        minutes = snapshot(
            partials.filter("NOT late").groupBy(*MINUTE_KEY, "closer").agg(*agg_exprs)
        )

        is_closed = F.col("bucket_ms") < watermark_ms
        batch_id_col = F.lit(batch_id)
        state = union_all(
            [
                prev_state,
                minutes.filter(~is_closed).withColumn("batch_id", batch_id_col),
            ]
        )
        unseen_trades = new_trades.filter("stored_by IS NULL").withColumn(
            "batch_id", batch_id_col
        )
        writes = [
            partial(self.seen.append, unseen_trades),
            partial(self.open.overwrite, state),
        ]
        if n_late:
            writes.append(
                partial(
                    self.late.insert_ignore,
                    partials.filter("late").select(TRADE.columns),
                )
            )
        if watermark_ms > emitted_ms:
            writes.append(partial(self.closings.append, watermarks))
            writes.append(
                partial(self._emit, minutes.filter(is_closed), emitted_ms, watermark_ms)
            )
        run_concurrently(self.spark, *writes)
        write_json(
            self.spark,
            self._progress_after(batch_id),
            {"batch_id": batch_id, "closed_ms": watermark_ms},
        )

    def finish(self) -> None:
        """Emit the minutes that are still open. Call this at the end of the stream, not on a temporary stop."""
        self.deliveries.flush()
        progress = read_latest_json(self.spark, self._progress)
        minutes = self._open_after(progress.get("batch_id", -1)).withColumn(
            "closer", F.lit(None)
        )
        if (last_ms := minutes.agg(F.max("bucket_ms")).first()[0]) is not None:
            write_json(self.spark, self._end, {"closed_ms": last_ms + MINUTE_MS})
            self._emit(minutes, progress["closed_ms"], last_ms)

    def read(self) -> DataFrame:
        """Return the totals with ``n_late``. A minute with only late trades has zero totals and its closing batch."""
        late_counts = (
            with_receive_time(self.late.read())
            .groupBy(*MINUTE_KEY)
            .agg(F.count("*").alias("n_late"))
        )
        joined = self.totals.read().join(
            _with_closing_batch(late_counts, self.closings.read()), MINUTE_KEY, "full"
        )
        closed_batch = F.when(F.col("n_trades").isNull(), F.col("closer")).otherwise(
            F.col("closed_batch")
        )
        minutes = joined.select(
            *self.totals.columns[:-1], "n_late", closed_batch.alias("closed_batch")
        )
        return minutes.fillna(0, ["n_trades", "qty_sum", "n_late"])

    def _fresh(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Return the first arrival of each key not seen in an earlier micro-batch."""
        numbered = (
            trades
            if "batch_no" in trades.columns
            else trades.withColumn("batch_no", F.lit(batch_id))
        )
        seen_keys = self.seen.near(trades).select(
            *TRADE.key, F.col("batch_id").alias("stored_by")
        )
        deduplicated = deduplicate_by_arrival(
            numbered.select(*TRADE.columns, "batch_no"), TRADE, delivery="batch_no"
        )
        joined = deduplicated.join(seen_keys, list(TRADE.key), "left")
        return joined.filter(F.coalesce("stored_by", F.lit(batch_id)) == batch_id)

    def _progress_after(self, batch_id: int) -> str:
        return f"{self._progress}/{batch_id:09}.json"

    def _closed_ms(self, path: str) -> int:
        return (
            read_json(self.spark, path)["closed_ms"]
            if exists(self.spark, path)
            else _INITIAL_WATERMARK
        )

    def _open_after(self, batch_id: int) -> DataFrame:
        return self.open.read().filter(F.col("batch_id") == batch_id)

    def _emit(self, minutes: DataFrame, first_ms: int, last_ms: int) -> None:
        """Append the minutes in a time range, skipping those already written by an interrupted attempt."""
        vwap = safe_div(F.col("turnover"), F.col("qty_sum"))
        totals = minutes.withColumns({"vwap": vwap, "closed_batch": F.col("closer")})
        self.totals.append(
            totals.join(self.totals.between(first_ms, last_ms), MINUTE_KEY, "left_anti")
        )


def _with_closing_batch(
    rows: DataFrame, watermarks: DataFrame, series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Add ``closer``, the first delivery whose watermark passed each row's minute, using a reverse running minimum."""
    watermark_positions = watermarks.select(
        (1 - F.col("closed_ms")).alias("position"), F.col("batch_no").alias("closer")
    )
    minute_positions = rows.select(
        "bucket_ms", (-F.col("bucket_ms")).alias("position")
    ).distinct()
    closing_batches = running_min(
        union_all([minute_positions, watermark_positions]),
        ["closer"],
        replace(series, keys=(), position="position"),
    )
    return rows.join(closing_batches.drop("position"), "bucket_ms")


def stream_trade_windows(
    trades: DataFrame, windows: TradeWindows, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of typed trades into windows. Without a ``batch_no`` column, each micro-batch is a delivery.

    With it, deliveries must arrive in ascending order, but may be split across micro-batches at any point. The latest
    delivery is processed when the next one begins, or earlier by calling ``windows.deliveries.flush()``.
    """
    handler = (
        windows.deliveries.take if "batch_no" in trades.columns else windows.absorb
    )
    return for_each_batch(
        trades, handler, windows.warehouse.path("_checkpoints/trade_windows"), interval
    )
