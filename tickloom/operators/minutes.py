"""Per-minute metrics for each symbol, aggregated from ticks. Minutes without ticks produce no rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS, SECOND_MS
from tickloom.functions.market import imbalance, log_ratio, spread_mid
from tickloom.functions.rolling import trailing_window, simple_return
from tickloom.functions.values import safe_div
from tickloom.operators.series import (
    MINUTE_KEY,
    MINUTE_SERIES,
    SeriesSpec,
    snapshot_minute_series,
    with_lookback,
)
from tickloom.runtime import union_all

VOLATILITY_ROWS = 5


def latest_in_bucket(tiebreak_col: str, *columns: str) -> Column:
    """Build an aggregate for the group's latest tick as a struct, breaking ties by the highest ``tiebreak_col``."""
    return F.max(F.struct("ts_ms", tiebreak_col, *columns))


def sum_where(condition: Column, value_col: str) -> Column:
    """Build an aggregate that sums ``value_col`` over rows matching the condition, or gives 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0.0))


def trade_totals() -> list[Column]:
    """Build the aggregates for ``minute_trades``. Trades with a null maker flag count towards neither taker side."""
    return [
        F.count("*").alias("n_trades"),
        F.sum("quantity").alias("qty_sum"),
        safe_div(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias(
            "vwap"
        ),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        sum_where(~F.col("taker_sold"), "quantity").alias("taker_buy_qty"),
        sum_where(F.col("taker_sold"), "quantity").alias("taker_sell_qty"),
    ]


def minute_trades(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume, VWAP and taker flow per symbol and minute."""
    return trades.groupBy(*MINUTE_KEY).agg(*trade_totals())


def last_quote() -> Column:
    """Build an aggregate for the group's last quote as a struct named ``close``."""
    return latest_in_bucket(
        "order_book_update_id", "best_bid", "best_ask", "bid_qty", "ask_qty"
    ).alias("close")


def closing_columns() -> list[Column]:
    """Return the price, spread, mid, timestamp, size and update id columns for the quote in ``close``."""
    bid = F.col("close.best_bid")
    ask = F.col("close.best_ask")
    derived_cols = (expr.alias(name) for name, expr in spread_mid(bid, ask).items())
    passthrough_cols = (
        F.col(f"close.{name}")
        for name in ("bid_qty", "ask_qty", "order_book_update_id")
    )
    return [
        bid,
        ask,
        *derived_cols,
        F.col("close.ts_ms").alias("src_ts_ms"),
        *passthrough_cols,
    ]


def spreads(quotes: DataFrame) -> DataFrame:
    """Return each minute's last quote and quote count, with no fallback to an earlier quote if the last is crossed."""
    closes_df = quotes.groupBy(*MINUTE_KEY).agg(
        last_quote(), F.count("*").alias("n_quotes")
    )
    return closes_df.select(*MINUTE_KEY, *closing_columns(), "n_quotes")


def minute_mids(quotes: DataFrame) -> DataFrame:
    """Return each minute's closing mid, dropping minutes where it is null."""
    return spreads(quotes).select(*MINUTE_KEY, "mid").filter(F.col("mid").isNotNull())


def mid_returns(quotes: DataFrame) -> DataFrame:
    """Compute ``ret``, the log return of the closing mid, between consecutive clock minutes that both have a mid."""
    shift = F.col("shift")
    exploded_df = minute_mids(quotes).withColumn(
        "shift", F.explode(F.array(F.lit(0), F.lit(MINUTE_MS)))
    )
    mid, previous_mid = (
        F.max(F.when(shift == offset_ms, F.col("mid"))) for offset_ms in (0, MINUTE_MS)
    )
    return (
        exploded_df.groupBy("symbol", (F.col("bucket_ms") + shift).alias("bucket_ms"))
        .agg(log_ratio(mid, previous_mid).alias("ret"))
        .filter(F.col("ret").isNotNull())
    )


def side_totals() -> list[Column]:
    """Build aggregates for the total posted size on each side of the book."""
    side = F.col("side")
    return [
        sum_where(side == "bid", "qty").alias("bid_qty"),
        sum_where(side == "ask", "qty").alias("ask_qty"),
    ]


def filter_bucket_tail(df: DataFrame, tail_ms: int = SECOND_MS) -> DataFrame:
    """Keep rows less than ``tail_ms`` before their minute's last row. The window never crosses a minute boundary."""
    with_last_ts_df = df.withColumn(
        "_last_ms", F.max("ts_ms").over(Window.partitionBy(*MINUTE_KEY))
    )
    return with_last_ts_df.filter(F.col("ts_ms") > F.col("_last_ms") - tail_ms).drop(
        "_last_ms"
    )


def book_imbalance(depth: DataFrame, tail_ms: int = SECOND_MS) -> DataFrame:
    """Compute the bid/ask size imbalance over the last ``tail_ms`` of activity in each minute.

    Repeated updates to a price level are all counted. Levels are pre-aggregated per millisecond, which caps
    each minute's window partition at 60,000 rows.
    """
    per_ms_df = depth.groupBy(*MINUTE_KEY, "ts_ms").agg(*side_totals())
    bid_qty = F.sum("bid_qty")
    ask_qty = F.sum("ask_qty")
    return (
        filter_bucket_tail(per_ms_df, tail_ms)
        .groupBy(*MINUTE_KEY)
        .agg(
            bid_qty.alias("bid_qty_1s"),
            ask_qty.alias("ask_qty_1s"),
            imbalance(bid_qty, ask_qty).alias("imb"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def last_price() -> Column:
    """Build an aggregate for ``px_close``, the price of the group's last ticker."""
    return latest_in_bucket("event_time", "last_price")["last_price"].alias("px_close")


def minute_close(tickers: DataFrame) -> DataFrame:
    return tickers.groupBy(*MINUTE_KEY).agg(last_price())


def close_returns(tickers: DataFrame) -> DataFrame:
    """Compute ``ret``, the simple return between a symbol's consecutive closes, regardless of time gaps."""
    returns_df = with_lookback(
        minute_close(tickers),
        1,
        lambda window: {"ret": simple_return(F.col("px_close"), window)},
    )
    return returns_df.select(*MINUTE_KEY, "ret").filter(F.col("ret").isNotNull())


def with_volatility(
    closes_df: DataFrame,
    n_rows: int = VOLATILITY_ROWS,
    series: SeriesSpec = MINUTE_SERIES,
) -> DataFrame:
    """Add ``ret`` and ``vol5m``, the mean absolute return over the symbol's last ``n_rows`` closes."""

    def build_volatility_cols(window: WindowSpec) -> dict[str, Column]:
        ret = simple_return(F.col("px_close"), window)
        return {
            "ret": ret,
            "vol5m": F.avg(F.abs(ret)).over(trailing_window(window, n_rows)),
        }

    return with_lookback(closes_df, n_rows, build_volatility_cols, series)


def rolling_vol_5m(tickers: DataFrame) -> DataFrame:
    return with_volatility(minute_close(tickers))


def recompute_volatility(
    existing_df: DataFrame, closes_df: DataFrame, updated_keys_df: DataFrame
) -> DataFrame:
    """Recompute the volatility rows that depend on the minutes in ``updated_keys_df``.

    ``closes_df`` holds the new closes for those minutes; an updated minute without one is treated as deleted.
    ``existing_df`` must include five rows before and after each symbol's updated minutes. ``affected`` is true
    when any of the six closes a row depends on changed value.
    """

    def build_change_flags(window: WindowSpec) -> dict[str, Column]:
        lookback_window = trailing_window(window, VOLATILITY_ROWS + 1)
        is_changed = ~F.col("px_close").eqNullSafe(F.col("old_close"))
        return {
            "dependent": F.max("touched").over(lookback_window),
            "affected": F.max(is_changed).over(lookback_window),
        }

    input_dfs = [
        existing_df.select(*MINUTE_KEY, F.col("px_close").alias("old_close")),
        closes_df,
        updated_keys_df.withColumn("touched", F.lit(True)),
    ]
    current_close = F.when(F.col("touched"), F.col("px_close")).otherwise(
        F.col("old_close")
    )
    merged_df, series = snapshot_minute_series(
        outer_join_minute_tables(input_dfs).withColumn("px_close", current_close)
    )
    flagged_df = with_lookback(
        merged_df, VOLATILITY_ROWS, build_change_flags, series
    ).filter(F.col("px_close").isNotNull())
    recomputed_df = with_volatility(flagged_df, series=series).filter("dependent")
    return recomputed_df.select(*MINUTE_KEY, "px_close", "ret", "vol5m", "affected")


def outer_join_minute_tables(tables: list[DataFrame]) -> DataFrame:
    """Full outer join minute tables with distinct column names in a single shuffle.

    If a table has several rows for a minute, the maximum of each column is used.
    """
    union_df = union_all(tables)
    value_cols = [name for name in union_df.columns if name not in MINUTE_KEY]
    return union_df.groupBy(*MINUTE_KEY).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def features_minute(
    trades: DataFrame, quotes: DataFrame, depth: DataFrame, volatility: DataFrame
) -> DataFrame:
    """Join the four minute tables, keeping minutes with a trade, quote or ticker and dropping depth-only minutes."""
    active_flag = F.lit(True).alias("active")
    joined_df = outer_join_minute_tables(
        [
            trades.select(*MINUTE_KEY, "n_trades", "qty_sum", "vwap", active_flag),
            depth.select(*MINUTE_KEY, "imb"),
            quotes.select(*MINUTE_KEY, "spread", "mid", active_flag),
            volatility.select(*MINUTE_KEY, "vol5m", active_flag),
        ]
    )
    return joined_df.filter("active").drop("active")
