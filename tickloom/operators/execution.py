"""Execution analytics from trades and quotes: prevailing quotes, taker costs and price impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SECOND_MS, time_bucket
from tickloom.functions.market import BASIS_POINTS, midpoint, premium_bp, spread_mid
from tickloom.functions.values import safe_div
from tickloom.operators.minutes import mid_returns, minute_trades
from tickloom.operators.series import (
    IDS_PER_BLOCK,
    MINUTE_KEY,
    TICK_BLOCK_MS,
    SeriesSpec,
    forward_fill,
    with_lookback,
)
from tickloom.operators.ticks import filter_uncrossed
from tickloom.runtime import union_all

QUOTE_COLUMNS = ("order_book_update_id", "best_bid", "best_ask")
# Two positions per millisecond, so that a quote sorts before lookup rows with the same timestamp.
_TIMELINE = SeriesSpec(position="position", block_width=2 * TICK_BLOCK_MS)


def last_quote_per_timestamp(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and millisecond, the only one that can be the prevailing quote."""
    latest = (
        F.max_by(name, "order_book_update_id").alias(name) for name in QUOTE_COLUMNS
    )
    return quotes.groupBy("symbol", "ts_ms").agg(*latest)


def with_prevailing_quote(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join: add the symbol's last quote at or before each row's ``ts_ms``, however old, with its ``quote_ts_ms``.

    Both inputs are unioned into one timeline and forward-filled in ten-minute blocks. Pre-aggregate
    ``events`` to a few rows per symbol and millisecond to keep the block size bounded.
    """
    quote_position = 2 * F.col("ts_ms")
    latest_quotes = last_quote_per_timestamp(quotes).select(
        "symbol",
        quote_position.alias("position"),
        F.col("ts_ms").alias("quote_ts_ms"),
        *QUOTE_COLUMNS,
    )
    timeline = union_all(
        [events.withColumn("position", quote_position + 1), latest_quotes]
    )
    filled = forward_fill(timeline, ["quote_ts_ms", *QUOTE_COLUMNS], _TIMELINE)
    return filled.filter(F.col("ts_ms").isNotNull()).drop("position")


def trades_with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each trade to the prevailing quote at its receive time and compute the effective spread."""
    prevailing_quotes = with_prevailing_quote(
        trades.select("symbol", "ts_ms").distinct(), quotes
    )
    mid = spread_mid(F.col("best_bid"), F.col("best_ask"))["mid"]
    return trades.join(prevailing_quotes, ["ts_ms", "symbol"], "left").select(
        "symbol",
        "trade_id",
        "ts_ms",
        "price",
        "quantity",
        *QUOTE_COLUMNS,
        (F.col("ts_ms") - F.col("quote_ts_ms")).alias("quote_age_ms"),
        (2 * F.abs(premium_bp(F.col("price"), mid))).alias("effective_spread_bp"),
    )


def trade_markouts(
    trades: DataFrame, quotes: DataFrame, horizons_s: Sequence[int] = (1, 30, 300)
) -> DataFrame:
    """Compute volume-weighted taker cost versus the mid and taker-signed price impact, per symbol and horizon."""
    signed_qty = F.when(F.col("taker_sold"), -F.col("quantity")).otherwise(
        F.col("quantity")
    )
    flow_cols = ["n_trades", "quantity", "signed_quantity", "signed_value"]
    flow_per_ms = (
        trades.filter(F.col("taker_sold").isNotNull())
        .groupBy("symbol", "ts_ms")
        .agg(
            F.count("*"),
            F.sum("quantity"),
            F.sum(signed_qty),
            F.sum(signed_qty * F.col("price")),
        )
        .toDF("symbol", "ts_ms", *flow_cols)
    )
    delay = F.col("delay_s")
    lookups = flow_per_ms.withColumn(
        "delay_s", F.explode(F.lit([0, *horizons_s]))
    ).withColumns(
        {
            "ts_ms": F.col("ts_ms") + delay * SECOND_MS,
            **{name: F.when(delay == 0, F.col(name)) for name in flow_cols},
        }
    )
    mid = midpoint(F.col("best_bid"), F.col("best_ask"))
    mid_paths = (
        with_prevailing_quote(lookups, filter_uncrossed(quotes))
        .groupBy("symbol", (F.col("ts_ms") - delay * SECOND_MS).alias("traded_ms"))
        .agg(
            *(F.max(name).alias(name) for name in flow_cols),
            *(
                F.max(F.when(delay == seconds, mid)).alias(f"mid_{seconds}")
                for seconds in (0, *horizons_s)
            ),
        )
        .filter(F.col("mid_0").isNotNull())
    )
    start_mid = F.col("mid_0")
    net_qty = F.col("signed_quantity")
    volume = F.sum("quantity")
    cost = safe_div(
        F.sum(
            BASIS_POINTS
            * safe_div(F.col("signed_value") - net_qty * start_mid, start_mid)
        ),
        volume,
    )
    markouts = [
        F.struct(
            F.lit(seconds).alias("horizon_s"),
            F.sum("n_trades").alias("n_trades"),
            cost.alias("cost_bp"),
            safe_div(
                F.sum(net_qty * premium_bp(F.col(f"mid_{seconds}"), start_mid)), volume
            ).alias("impact_bp"),
        )
        for seconds in horizons_s
    ]
    return (
        mid_paths.groupBy("symbol")
        .agg(F.array(*markouts).alias("outcomes"))
        .select("symbol", F.inline("outcomes"))
    )


def order_flow_imbalance(quotes: DataFrame) -> DataFrame:
    """Compute per-minute net size added at the best bid or removed at the best ask (Cont, Kukanov and Stoikov, 2014).

    Each change between consecutive uncrossed quotes, ordered by time and id, is assigned to the later quote's minute.
    Unlike summing depth updates, this distinguishes new size from restated size. Changes are pre-aggregated per
    millisecond and id block, so the ordered blocks only process those aggregates, even during bursts of quotes.
    """

    def compute_ofi(prev: Column, curr: Column) -> Column:
        def inflow(price_improvement: Column, qty_col: str) -> Column:
            return (price_improvement >= 0).cast("int") * curr[qty_col] - (
                price_improvement <= 0
            ).cast("int") * prev[qty_col]

        return inflow(curr.best_bid - prev.best_bid, "bid_qty") - inflow(
            prev.best_ask - curr.best_ask, "ask_qty"
        )

    def compute_depth(quote: Column) -> Column:
        return (quote.bid_qty + quote.ask_qty) / 2

    update_id = F.col("order_book_update_id")
    cell_key = ["ts_ms", "symbol", "id_block"]
    quote = F.col("quote")
    cells = (
        filter_uncrossed(quotes)
        .filter((F.col("bid_qty") >= 0) & (F.col("ask_qty") >= 0))
        .withColumn("id_block", time_bucket(update_id, IDS_PER_BLOCK))
        .withColumn("quote", F.struct(*QUOTE_COLUMNS, "bid_qty", "ask_qty"))
        .withColumn(
            "flow",
            compute_ofi(
                F.lag(quote).over(Window.partitionBy(*cell_key).orderBy(update_id)),
                quote,
            ),
        )
        .groupBy(*cell_key)
        .agg(
            F.min(quote).alias("first"),
            F.max(quote).alias("last"),
            F.count("flow").alias("n_changes"),
            F.sum("flow").alias("flow"),
            F.sum(F.when(F.col("flow").isNotNull(), compute_depth(quote))).alias(
                "depth"
            ),
        )
    )
    series = SeriesSpec(
        position="ts_ms", tiebreak="id_block", block_width=TICK_BLOCK_MS
    )
    lagged = with_lookback(
        cells,
        1,
        lambda w: {"entry": compute_ofi(F.lag("last").over(w), F.col("first"))},
        series,
    )

    def sum_with_boundary(cell_col: str, boundary_value: Column) -> Column:
        return F.sum(
            F.coalesce(cell_col, F.lit(0))
            + F.when(F.col("entry").isNotNull(), boundary_value).otherwise(0)
        )

    n_changes = sum_with_boundary("n_changes", F.lit(1))
    return (
        lagged.groupBy("symbol", time_bucket(F.col("ts_ms")).alias("bucket_ms"))
        .agg(
            n_changes.alias("n_changes"),
            sum_with_boundary("flow", F.col("entry")).alias("ofi"),
            safe_div(
                sum_with_boundary("depth", compute_depth(F.col("first"))), n_changes
            ).alias("mean_depth"),
        )
        .filter(F.col("n_changes") > 0)
    )


def flow_price_impact(
    trades: DataFrame, quotes: DataFrame, min_minutes: int = 5
) -> DataFrame:
    """Fit a per-symbol OLS regression of minute mid returns, in basis points, on net taker volume."""
    x = F.coalesce(F.col("taker_buy_qty") - F.col("taker_sell_qty"), F.lit(0.0))
    y = BASIS_POINTS * F.col("ret")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    aggs = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    return (
        mid_returns(quotes)
        .join(minute_trades(trades), MINUTE_KEY, "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_minutes"),
            *(F.when(has_variance, fn(y, x)).alias(name) for name, fn in aggs.items()),
        )
        .filter(F.col("n_minutes") >= min_minutes)
    )
