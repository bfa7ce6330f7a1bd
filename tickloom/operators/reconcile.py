"""Cross-feed reconciliation of exchange candles, aggregate trades, trades, quotes and the order book."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import SIDES
from tickloom.functions.clock import MINUTE_MS, time_bucket, utc_day
from tickloom.functions.market import midpoint, premium_bp
from tickloom.operators.keyed import all_not_null
from tickloom.operators.ranges import CELL, cell_totals, covering_cells
from tickloom.operators.series import MINUTE_KEY
from tickloom.runtime import union_all

PRICES = ["open_price", "high_price", "low_price", "close_price"]
COMPARED = [*PRICES, "base_asset_volume", "number_of_trades"]
CANDLE_KEY = ["symbol", "interval_minutes", "kline_start_time"]
RELATIVE_TOLERANCE = 1e-9
_ID_BITS = 4


def _differs(value: Column, expected: Column) -> Column:
    return F.abs(value - expected) > RELATIVE_TOLERANCE * F.abs(expected)


def get_final_candles(updates: Mapping[int, DataFrame]) -> DataFrame:
    """Return each candle's latest update, preferring closed ones. ``updates`` is keyed by interval in minutes."""
    all_updates = union_all(
        df.withColumn("interval_minutes", F.lit(minutes))
        for minutes, df in updates.items()
    )
    value_cols = [
        "event_time",
        *PRICES,
        "base_asset_volume",
        "quote_asset_volume",
        "number_of_trades",
    ]
    is_closed = F.coalesce("is_this_kline_closed", F.lit(False)).alias("is_closed")
    return (
        all_updates.filter(F.col("kline_start_time").isNotNull())
        .groupBy(*reversed(CANDLE_KEY))
        .agg(
            F.max(F.struct(is_closed, *value_cols)).alias("final"),
            F.count("*").alias("n_updates"),
        )
        .select(
            *CANDLE_KEY,
            *(f"final.{name}" for name in [*value_cols, "is_closed"]),
            "n_updates",
        )
    )


def reconcile_candles_with_trades(updates: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each closed one-minute candle with the captured trades of its minute, by exchange time.

    Trades are pre-aggregated per millisecond and joined on the minute bucket. A candle normally overlaps
    one bucket, or two if its start is not minute-aligned.
    """
    start = F.col("kline_start_time")
    trade_time = F.col("trade_time")
    candles = get_final_candles({1: updates}).filter("is_closed")
    minute_buckets = F.array_distinct(
        F.array(time_bucket(start), time_bucket(start + (MINUTE_MS - 1)))
    )
    candles = candles.withColumn("minute_ms", F.explode(minute_buckets))
    trade_totals = trades.groupBy(F.col("symbol").alias("traded"), trade_time).agg(
        F.count("*").alias("n"), F.sum("quantity").alias("quantity")
    )
    join_condition = (
        (F.col("symbol") == F.col("traded"))
        & (F.col("minute_ms") == time_bucket(trade_time))
        & trade_time.between(start, start + (MINUTE_MS - 1))
    )
    comparison = (
        candles.join(trade_totals, join_condition, "left")
        .groupBy("symbol", "kline_start_time")
        .agg(
            F.first("number_of_trades").alias("candle_trades"),
            F.first("base_asset_volume").alias("candle_volume"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("captured_trades"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("captured_volume"),
        )
    )
    status = (
        F.when(~all_not_null(["candle_trades", "candle_volume"]), "unknown")
        .when(F.col("captured_trades") < F.col("candle_trades"), "missing_trades")
        .when(F.col("captured_trades") > F.col("candle_trades"), "extra_trades")
        .when(
            _differs(F.col("captured_volume"), F.col("candle_volume")), "volume_differs"
        )
        .otherwise("match")
    )
    return comparison.withColumn("status", status)


def reconcile_candle_intervals(updates: Mapping[int, DataFrame]) -> DataFrame:
    """Roll closed one-minute candles up to each longer closed candle and compare the two."""

    def get_closed(tables: Mapping[int, DataFrame]) -> DataFrame:
        return get_final_candles(tables).filter(
            F.col("is_closed") & all_not_null(COMPARED)
        )

    start = F.col("kline_start_time")
    end = start + F.col("interval_minutes") * MINUTE_MS - 1
    long_candles = get_closed(
        {minutes: df for minutes, df in updates.items() if minutes > 1}
    ).select(
        *CANDLE_KEY,
        F.struct(*COMPARED).alias("stated"),
        F.explode(
            F.sequence(time_bucket(start), time_bucket(end), F.lit(MINUTE_MS))
        ).alias("minute_ms"),
    )
    minute_candles = get_closed({1: updates[1]}).select(
        F.col("symbol").alias("part_symbol"), start.alias("part_start"), *COMPARED
    )
    join_condition = (
        (F.col("symbol") == F.col("part_symbol"))
        & (F.col("minute_ms") == time_bucket(F.col("part_start")))
        & F.col("part_start").between(start, end)
    )
    rolled_up = (
        long_candles.join(minute_candles, join_condition, "left")
        .groupBy(*CANDLE_KEY, "stated")
        .agg(
            F.count("part_start").alias("n_minutes"),
            *_ohlc_aggregates(),
            F.sum("base_asset_volume").alias("base_asset_volume"),
            F.sum("number_of_trades").alias("number_of_trades"),
        )
    )
    reported = F.col("stated")
    fields_match = reduce(
        and_, (F.col(name) == reported[name] for name in [*PRICES, "number_of_trades"])
    )
    status = (
        F.when(F.col("n_minutes") != F.col("interval_minutes"), "incomplete")
        .when(
            fields_match
            & ~_differs(F.col("base_asset_volume"), reported["base_asset_volume"]),
            "match",
        )
        .otherwise("differs")
    )
    return rolled_up.select(*CANDLE_KEY, "n_minutes", *COMPARED, status.alias("status"))


def _ohlc_aggregates() -> list[Column]:
    """Build the OHLC aggregates. Minutes without trades repeat a stale price, so they are only a fallback."""

    def ohlc_where(condition: Column) -> list[Column]:
        start = F.when(condition, F.col("part_start"))
        high = F.when(condition, F.col("high_price"))
        low = F.when(condition, F.col("low_price"))
        return [
            F.min_by("open_price", start),
            F.max(high),
            F.min(low),
            F.max_by("close_price", start),
        ]

    candidates = zip(
        PRICES, ohlc_where(F.col("number_of_trades") > 0), ohlc_where(F.lit(True))
    )
    return [
        F.coalesce(traded, fallback).alias(name)
        for name, traded, fallback in candidates
    ]


def reconcile_book_with_quotes(
    snapshots: DataFrame, closing_quotes: DataFrame
) -> DataFrame:
    """Count how often the rebuilt top of book matches the minute's closing quote, per symbol and UTC day.

    Only minutes with a snapshot and an uncrossed close are included. A low match rate indicates lost depth updates.
    """
    best_prices = (
        F.max(F.when(F.col("side") == side, F.col("price"))).alias(side)
        for side in SIDES
    )
    top_of_book = (
        snapshots.filter(F.col("level_no") == 1).groupBy(*MINUTE_KEY).agg(*best_prices)
    )
    bid, ask = F.col("bid"), F.col("ask")
    return (
        top_of_book.join(closing_quotes.filter(F.col("mid").isNotNull()), MINUTE_KEY)
        .groupBy("symbol", utc_day(F.col("bucket_ms")).alias("day"))
        .agg(
            F.count("*").alias("n_minutes"),
            F.count_if((bid == F.col("best_bid")) & (ask == F.col("best_ask"))).alias(
                "n_matching"
            ),
            F.count_if(~all_not_null(SIDES)).alias("n_one_sided"),
            F.avg(F.abs(premium_bp(midpoint(bid, ask), F.col("mid")))).alias(
                "mid_error_bp"
            ),
        )
    )


def reconcile_agg_trades(agg_trades: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each aggregate trade with the individual trades in its id range.

    Ranges are split into aligned cells of ids and joined to per-cell totals, so a corrupt range spanning
    billions of ids produces only a few hundred rows.
    """
    first = F.col("first_trade_id")
    last = F.col("last_trade_id")
    group_cols = ["symbol", "aggregate_trade_id", "price", "quantity", "n_expected"]
    ranges = agg_trades.filter(first <= last).withColumn(
        "n_expected", F.try_add(F.try_subtract(last, first), F.lit(1))
    )
    range_totals = (
        covering_cells(ranges, "first_trade_id", "last_trade_id", _ID_BITS)
        .join(_trade_cells(trades), ["symbol", *CELL], "left")
        .groupBy(*group_cols)
        .agg(*_cell_totals())
        .fillna({"n_found": 0, "qty_found": 0.0})
    )
    status = (
        F.when(~F.col("n_found").eqNullSafe(F.col("n_expected")), "missing_trades")
        .when(~all_not_null(["price", "quantity"]), "unknown")
        .when(
            (F.col("low") != F.col("price")) | (F.col("high") != F.col("price")),
            "price_differs",
        )
        .when(_differs(F.col("quantity"), F.col("qty_found")), "quantity_differs")
        .otherwise("match")
    )
    return range_totals.select(
        "symbol",
        "aggregate_trade_id",
        "n_expected",
        "n_found",
        "qty_found",
        status.alias("status"),
    )


def _cell_totals() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_found", "qty_found")]
    return [*sums, F.min("low").alias("low"), F.max("high").alias("high")]


def _trade_cells(trades: DataFrame) -> DataFrame:
    price = F.col("price")
    measures = {
        "n_found": F.lit(1).cast("bigint"),
        "qty_found": F.col("quantity"),
        "low": price,
        "high": price,
    }
    return cell_totals(
        trades, ["symbol"], "trade_id", measures, _cell_totals(), _ID_BITS
    )
