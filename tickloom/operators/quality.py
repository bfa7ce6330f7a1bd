"""Data quality metrics for a capture: redeliveries, missing messages, outages and crossed quotes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.feeds import Feed
from tickloom.functions.clock import time_bucket, utc_day
from tickloom.functions.market import quoted_spread_bp
from tickloom.operators.keyed import all_not_null, null_non_finite
from tickloom.operators.labels import horizon_mid, is_labelled
from tickloom.operators.minutes import outer_join_minute_tables
from tickloom.operators.series import (
    IDS_PER_BLOCK,
    MINUTE_KEY,
    TICK_BLOCK_MS,
    SeriesSpec,
    forward_fill,
    running_sum,
    with_lookback,
)
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import snapshot, union_all

# The collector's reconnect delay. Any dropped connection leaves a gap at least this long.
RECONNECT_MS = 3000


def redelivery_stats(staged_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute duplicate key counts, conflicting key counts and the maximum redelivery delay per feed and symbol."""
    key_stats_df = union_all(
        _copies_per_key(df, feed) for feed, df in staged_dfs.items()
    )
    return key_stats_df.groupBy("feed", "symbol").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("copies") > 1).alias("n_repeated_keys"),
        F.count_if("conflicting").alias("n_conflicting_keys"),
        F.max("delay_ms").alias("max_repeat_delay_ms"),
    )


def _copies_per_key(df: DataFrame, feed: Feed) -> DataFrame:
    # Duplicates match if and only if their min and max payloads are equal, which avoids a distinct count.
    payload = F.struct(
        *(field.name for field in feed.payload if field.name not in feed.key)
    )
    return (
        with_receive_time(null_non_finite(df).filter(all_not_null(feed.key)))
        .groupBy(*feed.key[1:], "symbol")
        .agg(
            F.count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
            (F.max("ts_ms") - F.min("ts_ms")).alias("delay_ms"),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "symbol",
            "copies",
            "conflicting",
            "delay_ms",
        )
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find ranges of missing trade ids, with the receive times of the trades before and after each gap."""

    def build_lag_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": F.lag("trade_id").over(window),
            "before_ts_ms": F.lag("ts_ms").over(window),
        }

    valid_df = with_receive_time(trades.filter(all_not_null(["symbol", "trade_id"])))
    trade_ids_df = valid_df.groupBy("symbol", "trade_id").agg(
        F.min("ts_ms").alias("ts_ms")
    )
    previous_id = F.col("previous_id")
    current_id = F.col("trade_id")
    return (
        with_lookback(
            trade_ids_df,
            1,
            build_lag_cols,
            SeriesSpec(position="trade_id", block_width=IDS_PER_BLOCK),
        )
        .filter(previous_id + 1 < current_id)
        .select(
            "symbol",
            (previous_id + 1).alias("first_missing_id"),
            (current_id - 1).alias("last_missing_id"),
            F.try_subtract(current_id - 1, previous_id).alias("n_missing"),
            "before_ts_ms",
            F.col("ts_ms").alias("after_ts_ms"),
        )
    )


def depth_sequence_gaps(depth: DataFrame) -> DataFrame:
    """Find depth updates whose id range is not contiguous with the previous one, classed as ``gap`` or ``overlap``."""
    id_cols = ["symbol", "final_update_id", "first_update_id"]
    updates_df = (
        with_receive_time(depth.filter(all_not_null(id_cols)))
        .groupBy("symbol", "final_update_id")
        .agg(
            F.min("first_update_id").alias("first_update_id"),
            F.min("ts_ms").alias("ts_ms"),
        )
    )
    lagged_df = with_lookback(
        updates_df,
        1,
        lambda window: {"previous_final_id": F.lag("final_update_id").over(window)},
        SeriesSpec(position="final_update_id", block_width=IDS_PER_BLOCK),
    )
    first_id = F.col("first_update_id")
    expected_id = F.col("previous_final_id") + 1
    return lagged_df.filter(first_id != expected_id).select(
        *id_cols,
        "previous_final_id",
        F.try_subtract(first_id, expected_id).alias("n_missing"),
        F.when(first_id > expected_id, "gap").otherwise("overlap").alias("kind"),
        "ts_ms",
    )


def capture_sessions(
    staged_dfs: Iterable[DataFrame], gap_ms: int = RECONNECT_MS
) -> DataFrame:
    """Sessionize the combined feeds, starting a new session after at least ``gap_ms`` without a message.

    Such a gap cannot fit inside a time bucket of width ``gap_ms``, so sessions are computed over buckets, not rows.
    """
    events_df = with_receive_time(
        union_all(df.select("symbol", "recv_unix") for df in staged_dfs)
    )
    time_range_aggs = F.min("start_ts_ms").alias("start_ts_ms"), F.max(
        "end_ts_ms"
    ).alias("end_ts_ms")
    symbol_buckets_df = snapshot(
        events_df.groupBy(
            time_bucket(F.col("ts_ms"), gap_ms).alias("slot_ms"), "symbol"
        ).agg(
            F.min("ts_ms").alias("start_ts_ms"),
            F.max("ts_ms").alias("end_ts_ms"),
            F.count("*").alias("n_rows"),
        )
    )

    def flag_session_starts(window: WindowSpec) -> dict[str, Column]:
        idle_ms = F.col("start_ts_ms") - F.lag("end_ts_ms").over(window)
        is_session_start = F.coalesce(idle_ms >= gap_ms, F.lit(True))
        return {
            "session_no": is_session_start.cast("bigint"),
            "outage_before_ms": F.when(is_session_start, idle_ms),
        }

    global_series = SeriesSpec(keys=(), position="slot_ms")
    buckets_df = snapshot(
        with_lookback(
            symbol_buckets_df.groupBy("slot_ms").agg(*time_range_aggs),
            1,
            flag_session_starts,
            global_series,
        )
    )
    sessionized_df = running_sum(
        buckets_df.select("slot_ms", "session_no", "outage_before_ms"),
        ["session_no"],
        global_series,
    )
    return (
        symbol_buckets_df.join(sessionized_df, "slot_ms")
        .groupBy("session_no")
        .agg(
            *time_range_aggs,
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.max("outage_before_ms").alias("outage_before_ms"),
        )
    )


def minute_coverage(
    trades: DataFrame, quotes: DataFrame, depth: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Count the minutes covered by each feed, and those that produce metric or feature rows, per symbol and UTC day."""

    def flag_presence(df: DataFrame, name: str, *extra_cols: Column) -> DataFrame:
        return df.select(*MINUTE_KEY, F.lit(True).alias(name), *extra_cols)

    quote_flags_df = flag_presence(
        horizon_mid(quotes), "quote", is_labelled().alias("labelled")
    )
    minute_df = outer_join_minute_tables(
        [
            flag_presence(trades, "trade"),
            quote_flags_df,
            flag_presence(tickers, "ticker"),
            flag_presence(depth, "depth"),
        ]
    )
    has_metrics = F.coalesce("trade", "quote", "ticker", F.lit(False))
    return minute_df.groupBy("symbol", utc_day(F.col("bucket_ms")).alias("day")).agg(
        *(
            F.count(name).alias(f"{name}_minutes")
            for name in ("trade", "quote", "ticker", "depth")
        ),
        F.count_if(has_metrics).alias("metric_minutes"),
        F.count_if(~has_metrics).alias("depth_only_minutes"),
        F.count_if("labelled").alias("labelled_minutes"),
    )


def crossed_quote_episodes(quotes: DataFrame) -> DataFrame:
    """Find each maximal run of consecutive crossed quotes per symbol, with its length and largest cross.

    A run is identified by the uncrossed quote that ends it. Quotes are partitioned by millisecond, symbol and id
    block, then split into segments (``piece``) that each end with an uncrossed quote, except possibly the last.
    Only these unterminated segments need the first uncrossed quote of a later partition, which is found with a
    backward fill (a forward fill over reversed time).
    """
    update_id = F.col("order_book_update_id")
    is_crossed = F.col("best_ask") < F.col("best_bid")
    partition_cols = ["ts_ms", "symbol", "id_block"]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(update_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments_df = (
        quotes.withColumn("id_block", time_bucket(update_id, IDS_PER_BLOCK))
        .withColumn("piece", F.count(F.when(~is_crossed, 1)).over(preceding_window))
        .groupBy(*partition_cols, "piece")
        .agg(
            F.count_if(is_crossed).alias("n_quotes"),
            F.min(update_id).alias("first_id"),
            F.max(-quoted_spread_bp(F.col("best_bid"), F.col("best_ask"))).alias(
                "max_cross_bp"
            ),
            F.max(F.when(~is_crossed, update_id)).alias("end_id"),
            F.max(F.when(~is_crossed, F.col("ts_ms"))).alias("end_ts_ms"),
        )
        .filter((F.col("n_quotes") > 0) | (F.col("piece") == 0))
        .withColumns(
            {"reversed_ms": -F.col("ts_ms"), "reversed_id": F.bitwise_not("first_id")}
        )
    )
    reversed_series = SeriesSpec(
        position="reversed_ms", tiebreak="reversed_id", block_width=TICK_BLOCK_MS
    )
    return (
        forward_fill(segments_df, ["end_id", "end_ts_ms"], reversed_series)
        .filter(F.col("n_quotes") > 0)
        .groupBy("symbol", "end_id")
        .agg(
            F.min_by("first_id", F.struct("ts_ms", "first_id")).alias(
                "first_update_id"
            ),
            F.min("ts_ms").alias("start_ts_ms"),
            F.max("end_ts_ms").alias("end_ts_ms"),
            F.sum("n_quotes").alias("n_quotes"),
            F.max("max_cross_bp").alias("max_cross_bp"),
        )
        .drop("end_id")
    )
