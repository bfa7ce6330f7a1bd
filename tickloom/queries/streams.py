"""Streaming queries that process all available data and then return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import BOOK_TICKER, DEPTH, FEEDS, TICKER, TRADE, Feed
from tickloom.plans.metrics import summary_table
from tickloom.runtime import union_all
from tickloom.sources.dataset import Dataset
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import features, ingest, metrics, quotes


def stream_frames_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames into the eight keyed tables and report row counts and ID ranges per feed and symbol."""
    warehouse = Warehouse.for_one_run(spark)
    ingest.stream_ingest(
        Dataset(spark, data_dir).frame_stream(), warehouse
    ).awaitTermination()
    stored_ids = union_all(
        warehouse.feed_table(feed)
        .read()
        .selectExpr(f"'{feed.name}' AS feed", "symbol", f"{feed.id_column} AS id")
        for feed in FEEDS
    )
    return stored_ids.groupBy("feed", "symbol").agg(
        F.count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream so that each trade is stored exactly once."""
    table = Warehouse.for_one_run(spark).feed_table(TRADE)
    ingest.stream_dedup(
        Dataset(spark, data_dir).staged_stream(TRADE), table
    ).awaitTermination()
    return table.read()


def _streamed_minutes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.for_one_run(spark)
    metrics.stream_minute_metrics(
        Dataset(spark, data_dir).staged_stream(feed), feed, warehouse
    ).awaitTermination()
    return summary_table(warehouse, feed).read()


def stream_minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, volume, average price and taker flow per minute from the trade stream."""
    return _streamed_minutes(spark, data_dir, TRADE)


def stream_minute_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's closing quote, spread, mid price and sizes from the quote stream."""
    return _streamed_minutes(spark, data_dir, BOOK_TICKER).drop(
        "order_book_update_id", "horizon_mid"
    )


def stream_book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth imbalance in each minute's last active second from the depth update stream."""
    return _streamed_minutes(spark, data_dir, DEPTH)


def stream_rolling_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute closing prices, returns and rolling volatility from the ticker stream."""
    return _streamed_minutes(spark, data_dir, TICKER)


def stream_features_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joined minute metrics from the frame stream."""
    warehouse = Warehouse.for_one_run(spark)
    metrics.stream_features_minute(
        Dataset(spark, data_dir).frame_stream(), warehouse
    ).awaitTermination()
    return warehouse.minute_table("features_minute").read()


def stream_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30 features from the frame stream, using only data received by the end of each minute."""
    warehouse = Warehouse.for_one_run(spark)
    features.stream_feature_rows(
        Dataset(spark, data_dir).frame_stream(), warehouse
    ).awaitTermination()
    return features.feature_rows_table(warehouse).read()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest best bid and ask from the quote stream."""
    warehouse = Warehouse.for_one_run(spark)
    quotes.stream_latest_quotes(
        Dataset(spark, data_dir).staged_stream(BOOK_TICKER), warehouse
    ).awaitTermination()
    return quotes.latest_quotes_table(warehouse).read()


def stream_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute of the quote stream with the price direction over the 30 seconds after it ends."""
    warehouse = Warehouse.for_one_run(spark)
    quotes.stream_forward_labels(
        Dataset(spark, data_dir).staged_stream(BOOK_TICKER), warehouse
    ).awaitTermination()
    return quotes.forward_labels_table(warehouse).read()


def stream_quote_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than one minute in each symbol's quote stream."""
    warehouse = Warehouse.for_one_run(spark)
    quotes.stream_gaps(
        Dataset(spark, data_dir).staged_stream(BOOK_TICKER), warehouse
    ).awaitTermination()
    return quotes.GapMonitor(warehouse).read()
