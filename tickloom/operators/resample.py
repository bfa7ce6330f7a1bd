"""Resampling to multi-interval bars, a dense minute grid, time-weighted quotes and daily summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS, bucket_number, time_bucket, utc_day
from tickloom.functions.market import log_ratio, midpoint, quoted_spread_bp
from tickloom.functions.values import safe_div
from tickloom.operators.execution import last_quote_per_timestamp
from tickloom.operators.medians import exact_medians
from tickloom.operators.minutes import latest_in_bucket, minute_mids, sum_where
from tickloom.operators.series import MINUTE_KEY, explode_minutes, with_lookback
from tickloom.operators.ticks import filter_uncrossed
from tickloom.runtime import snapshot


def trade_bars(
    trades: DataFrame, widths_minutes: Sequence[int] = (1, 3, 5, 60, 1440)
) -> DataFrame:
    """Build OHLCV bars with VWAP at each width, rolled up from a single per-minute aggregation."""
    minute_bars = trades.groupBy("bucket_ms", "symbol").agg(
        F.min(F.struct("ts_ms", "trade_id", "price"))["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        latest_in_bucket("trade_id", "price")["price"].alias("close_price"),
        F.count("*").alias("n_trades"),
        F.sum("quantity").alias("qty_sum"),
        F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
    )
    bar_start = time_bucket(
        F.col("minute_ms"), F.col("width_minutes").cast("bigint") * MINUTE_MS
    )
    return (
        minute_bars.withColumnRenamed("bucket_ms", "minute_ms")
        .withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
        .groupBy("symbol", "width_minutes", bar_start.alias("bucket_ms"))
        .agg(
            F.min_by("open_price", "minute_ms").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "minute_ms").alias("close_price"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("qty_sum").alias("qty_sum"),
            safe_div(F.sum("turnover"), F.sum("qty_sum")).alias("vwap"),
        )
    )


def _expand_preceding_gap(minutes: DataFrame, previous_ms: Column) -> DataFrame:
    """Explode each row into one ``clock_ms`` row for its own minute and each missing minute since the previous row."""
    start_ms = F.coalesce(previous_ms + MINUTE_MS, F.col("bucket_ms"))
    return explode_minutes(minutes, start_ms, F.col("bucket_ms"), "clock_ms")


def dense_minute_grid(
    quotes: DataFrame, lags_minutes: Sequence[int] = (1, 5)
) -> DataFrame:
    """Forward-fill the mid to every minute of a symbol's history, adding its age and clock-time log returns.

    The mid from ``n`` minutes ago is among the last ``n`` observations, so the window runs before gap filling.
    """
    max_lag = max(lags_minutes)

    def collect_recent_mids(window: WindowSpec) -> dict[str, Column]:
        observations = F.collect_list(F.struct("bucket_ms", "mid")).over(
            window.rowsBetween(-max_lag, 0)
        )
        return {"recent": F.reverse(observations)}

    def lookup_as_of(minutes_ago: int) -> Column:
        candidates = (
            F.get("recent", index) for index in range(max(minutes_ago, 1) + 1)
        )
        cutoff_ms = F.col("clock_ms") - minutes_ago * MINUTE_MS
        return F.coalesce(
            *(
                F.when(candidate["bucket_ms"] <= cutoff_ms, candidate)
                for candidate in candidates
            )
        )

    grid = _expand_preceding_gap(
        with_lookback(minute_mids(quotes), max_lag, collect_recent_mids),
        F.get("recent", 1)["bucket_ms"],
    )
    latest = lookup_as_of(0)
    return grid.select(
        "symbol",
        F.col("clock_ms").alias("bucket_ms"),
        latest["mid"].alias("mid"),
        bucket_number(F.col("clock_ms") - latest["bucket_ms"], MINUTE_MS).alias(
            "age_minutes"
        ),
        *(
            log_ratio(latest["mid"], lookup_as_of(lag)["mid"]).alias(f"ret_{lag}m")
            for lag in lags_minutes
        ),
    )


def time_weighted_spread(quotes: DataFrame) -> DataFrame:
    """Compute each minute's mid and relative spread, weighted by how long each uncrossed quote was in effect.

    Intervals between quotes in the same minute are summed within that minute. The interval from a minute's last
    quote to the symbol's next quote is handled at minute grain and allocated across the minutes it spans.
    """
    bid = F.col("best_bid")
    ask = F.col("best_ask")
    ts_ms = F.col("ts_ms")
    measures = {"mid": midpoint(bid, ask), "spread_bp": quoted_spread_bp(bid, ask)}
    duration_ms = (
        F.lead(ts_ms).over(Window.partitionBy("bucket_ms", "symbol").orderBy(ts_ms))
        - ts_ms
    )
    minute_stats = (
        last_quote_per_timestamp(filter_uncrossed(quotes))
        .withColumn("bucket_ms", time_bucket(ts_ms))
        .withColumn("stood_ms", F.coalesce(duration_ms, F.lit(0)))
        .groupBy(*MINUTE_KEY)
        .agg(
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            *(
                F.sum(value * F.col("stood_ms")).alias(f"inner_{name}")
                for name, value in measures.items()
            ),
            *(F.max_by(value, ts_ms).alias(name) for name, value in measures.items()),
        )
    )
    lagged = with_lookback(
        minute_stats,
        1,
        lambda window: {"carried": F.lag(F.struct("last_ms", *measures)).over(window)},
    )

    prev_quote = F.col("carried")
    clock_ms = F.col("clock_ms")
    start_ms = F.coalesce(prev_quote["last_ms"], F.col("first_ms"))
    carried_ms = F.least(F.col("first_ms"), clock_ms + MINUTE_MS) - F.greatest(
        start_ms, clock_ms
    )

    def zero_outside_bucket(value: Column) -> Column:
        return F.when(clock_ms == F.col("bucket_ms"), value).otherwise(0)

    covered_ms = F.sum(
        carried_ms + zero_outside_bucket(F.col("last_ms") - F.col("first_ms"))
    )
    totals = {
        name: F.sum(
            F.coalesce(prev_quote[name] * carried_ms, F.lit(0.0))
            + zero_outside_bucket(F.col(f"inner_{name}"))
        )
        for name in measures
    }
    return (
        explode_minutes(lagged, time_bucket(start_ms), F.col("bucket_ms"), "clock_ms")
        .groupBy("symbol", "clock_ms")
        .agg(
            covered_ms.alias("covered_ms"),
            *(
                safe_div(total, covered_ms).alias(name)
                for name, total in totals.items()
            ),
        )
        .filter(F.col("covered_ms") > 0)
        .withColumnRenamed("clock_ms", "bucket_ms")
    )


def daily_symbol_summary(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute activity, turnover, price range, taker buy share, exact median spread and rank per UTC day and symbol."""
    keys = ["day", "symbol"]
    day = utc_day(F.col("ts_ms")).alias("day")
    trade_stats = trades.groupBy(day, "symbol").agg(
        F.count("*").alias("n_trades"),
        F.sum("quantity").alias("qty_sum"),
        F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        safe_div(sum_where(~F.col("taker_sold"), "quantity"), F.sum("quantity")).alias(
            "taker_buy_share"
        ),
    )
    spread = quoted_spread_bp(F.col("best_bid"), F.col("best_ask"))
    spreads = snapshot(
        filter_uncrossed(quotes).select(day, "symbol", spread.alias("value"))
    )
    quote_counts = spreads.groupBy(*keys).agg(F.count("*").alias("n_quotes"))
    medians = exact_medians(
        spreads, keys, quote_counts.agg(F.max("n_quotes")).first()[0] or 0
    )
    return (
        trade_stats.join(quote_counts.join(medians, keys, "left"), keys, "full")
        .fillna(0, ["n_trades", "n_quotes"])
        .select(
            *keys,
            "n_trades",
            "n_quotes",
            "qty_sum",
            "turnover",
            "high_price",
            "low_price",
            "taker_buy_share",
            F.col("median").alias("median_spread_bp"),
            F.rank()
            .over(Window.partitionBy("day").orderBy(F.desc("n_trades")))
            .alias("activity_rank"),
        )
    )
