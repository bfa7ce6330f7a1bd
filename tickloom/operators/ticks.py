"""Filter keyed rows to valid ticks for metrics, adding receive time ``ts_ms`` and minute bucket ``bucket_ms``.

Minute buckets use collector time, never exchange time. Filter only after deduplication: an invalid
first arrival is not replaced by a valid later duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import BOOK_TICKER, DEPTH, SIDES, TICKER, TRADE, Feed
from tickloom.functions.clock import receive_ms, time_bucket


def with_receive_time(df: DataFrame) -> DataFrame:
    ts_ms = receive_ms(F.col("recv_unix"))
    return df.withColumns({"ts_ms": ts_ms, "bucket_ms": time_bucket(ts_ms)})


def is_valid_trade() -> Column:
    return (F.col("price") > 0) & (F.col("quantity") > 0)


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a positive price and quantity. ``taker_sold`` is true where the buyer was the maker."""
    valid_df = trades.filter(is_valid_trade())
    return with_receive_time(valid_df).withColumnRenamed(
        "is_the_buyer_the_market_maker", "taker_sold"
    )


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with positive bid and ask prices. Crossed quotes and zero sizes are kept."""
    valid_df = quotes.filter(
        (F.col("best_bid_price") > 0) & (F.col("best_ask_price") > 0)
    )
    return with_receive_time(valid_df).withColumnsRenamed(
        {
            "best_bid_price": "best_bid",
            "best_bid_qty": "bid_qty",
            "best_ask_price": "best_ask",
            "best_ask_qty": "ask_qty",
        }
    )


def valid_depth(levels: DataFrame) -> DataFrame:
    """Return level updates with a positive quantity and a known side. Price is not validated."""
    return with_receive_time(
        levels.filter((F.col("qty") > 0) & F.col("side").isin(*SIDES))
    )


def valid_tickers(tickers: DataFrame) -> DataFrame:
    return with_receive_time(tickers.filter(F.col("last_price") > 0))


def filter_uncrossed(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("best_ask") >= F.col("best_bid"))


_FILTERS = {
    TRADE: valid_trades,
    BOOK_TICKER: valid_quotes,
    DEPTH: valid_depth,
    TICKER: valid_tickers,
}


def valid_ticks(df: DataFrame, feed: Feed) -> DataFrame:
    """Filter keyed rows to valid ticks. ``feed`` must be one of the four feeds used for metrics."""
    return _FILTERS[feed](df)
