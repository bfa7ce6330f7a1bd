"""Market analytics over the staged feeds: bars, execution quality, order books and profiles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK_TICKER, DEPTH, TRADE
from tickloom.operators import book, execution, minutes, peers, resample, sketches
from tickloom.sources.dataset import Dataset


def _trades_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.ticks(TRADE), data.ticks(BOOK_TICKER)


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample captured trades into bars of 1, 3, 5, 60 and 1,440 minutes."""
    return resample.trade_bars(Dataset(spark, data_dir).ticks(TRADE))


def dense_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's mid price to a gap-free minute grid and compute clock-time returns."""
    return resample.dense_minute_grid(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mid price and spread per minute, weighted by quote duration."""
    return resample.time_weighted_spread(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity, turnover, price range, median spread and rank per day and symbol."""
    return resample.daily_symbol_summary(*_trades_and_quotes(spark, data_dir))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the prevailing quote as of its receive time."""
    return execution.trades_with_quotes(*_trades_and_quotes(spark, data_dir))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker costs relative to the mid price, and taker-side markouts at 1, 30 and 300 seconds."""
    return execution.trade_markouts(*_trades_and_quotes(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net size added to the best bid or removed from the best ask, per symbol and minute."""
    return execution.order_flow_imbalance(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def flow_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of net taker volume on each symbol's mid price."""
    return execution.flow_price_impact(*_trades_and_quotes(spark, data_dir))


def order_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bid and ask levels per symbol at the end of each active minute."""
    return book.order_book_snapshots(Dataset(spark, data_dir).keyed(DEPTH))


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers by minute returns."""
    return peers.correlation_peers(
        minutes.mid_returns(Dataset(spark, data_dir).ticks(BOOK_TICKER))
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and tail quantiles of five per-minute metrics across all symbols."""
    trades, quotes = _trades_and_quotes(spark, data_dir)
    trade_metrics = minutes.minute_trades(trades).select("n_trades", "qty_sum", "vwap")
    return sketches.metric_quantiles(
        [trade_metrics, minutes.spreads(quotes).select("spread", "mid")]
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct price levels updated per symbol, by hour, by day and overall."""
    return sketches.distinct_levels(Dataset(spark, data_dir).staged(DEPTH))


def approx_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's threshold for the largest 1% of trades, and their share of the volume."""
    return sketches.large_trades(Dataset(spark, data_dir).ticks(TRADE))
