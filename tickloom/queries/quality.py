"""Data quality checks for capture completeness and cross-feed reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import (
    AGG_TRADE,
    BOOK_TICKER,
    DEPTH,
    FEEDS,
    KLINE_FEEDS,
    KLINES1,
    METRIC_FEEDS,
    TRADE,
)
from tickloom.operators import quality, reconcile, sketches
from tickloom.operators.book import order_book_snapshots
from tickloom.operators.minutes import spreads
from tickloom.plans.load import staged_batches
from tickloom.sources.dataset import Dataset


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts, delays and conflicting duplicates per feed and symbol."""
    return quality.redelivery_stats(staged_batches(Dataset(spark, data_dir)))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trade IDs missing from the capture."""
    return quality.trade_id_gaps(Dataset(spark, data_dir).staged(TRADE))


def depth_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the depth update sequence."""
    return quality.depth_sequence_gaps(Dataset(spark, data_dir).staged(DEPTH))


def capture_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify uninterrupted capture sessions across all feeds, and the outages between them."""
    return quality.capture_sessions(staged_batches(Dataset(spark, data_dir)).values())


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes covered by each feed and those retained in the feature matrix, per symbol and day."""
    return quality.minute_coverage(*map(Dataset(spark, data_dir).ticks, METRIC_FEEDS))


def crossed_quote_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive crossed quotes and report their length and depth."""
    return quality.crossed_quote_episodes(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly exchange-to-collector latency percentiles for each feed with an event time."""
    event_time_feeds = tuple(feed for feed in FEEDS if "event_time" in feed.columns)
    return sketches.feed_latency(
        staged_batches(Dataset(spark, data_dir), event_time_feeds)
    )


def _candle_updates(data: Dataset) -> dict[int, DataFrame]:
    return {
        interval_minutes: data.keyed(feed)
        for interval_minutes, feed in KLINE_FEEDS.items()
    }


def final_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each candle for all three intervals."""
    return reconcile.get_final_candles(_candle_updates(Dataset(spark, data_dir)))


def reconcile_candle_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one-minute candles and compare them with the three- and five-minute candles."""
    return reconcile.reconcile_candle_intervals(
        _candle_updates(Dataset(spark, data_dir))
    )


def reconcile_candles_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare captured trades with the exchange's closed one-minute candles."""
    data = Dataset(spark, data_dir)
    return reconcile.reconcile_candles_with_trades(
        data.keyed(KLINES1), data.ticks(TRADE)
    )


def reconcile_agg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aggregate trade with the individual trades in its ID range."""
    data = Dataset(spark, data_dir)
    return reconcile.reconcile_agg_trades(data.keyed(AGG_TRADE), data.ticks(TRADE))


def reconcile_book_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the order book rebuilt from depth updates matches the quote feed, per symbol and day."""
    data = Dataset(spark, data_dir)
    top_of_book = order_book_snapshots(data.keyed(DEPTH), depth=1)
    return reconcile.reconcile_book_with_quotes(
        top_of_book, spreads(data.ticks(BOOK_TICKER))
    )
