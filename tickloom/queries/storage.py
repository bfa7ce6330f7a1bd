"""Queries for loading keyed tables and refreshing stored minute tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import (
    AGG_TRADE,
    BOOK_TICKER,
    DEPTH,
    FEEDS,
    METRIC_FEEDS,
    TRADE,
    Feed,
)
from tickloom.operators.ticks import with_receive_time
from tickloom.plans import backfill
from tickloom.plans.audit import table_inventory
from tickloom.plans.compaction import compact_closed_days
from tickloom.plans.load import (
    Batches,
    first_load_report,
    load_feeds,
    merge_feeds,
    stage_logs,
    staged_batches,
)
from tickloom.plans.metrics import build_metrics, refresh_late_data
from tickloom.runtime import new_run_folder, snapshot, run_concurrently, union_all
from tickloom.sources.dataset import Dataset
from tickloom.sources.tables import FeedTable
from tickloom.sources.warehouse import Warehouse


def _load_feed_table(data: Dataset, feed: Feed) -> FeedTable:
    warehouse = Warehouse.for_one_run(data.spark)
    load_feeds({feed: data.staged(feed)}, warehouse)
    return warehouse.feed_table(feed)


def _prepare_merge_inputs(
    data: Dataset, feeds: tuple[Feed, ...]
) -> tuple[Warehouse, Batches]:
    """Load the staged rows into a new warehouse and stage the landing logs as the next batch to merge."""
    warehouse = Warehouse.for_one_run(data.spark)
    staging = Dataset(data.spark, warehouse.path("staging"))
    run_concurrently(
        data.spark,
        lambda: load_feeds(staged_batches(data, feeds), warehouse),
        lambda: stage_logs(data.landed(), staging, feeds),
    )
    return warehouse, staged_batches(staging, feeds)


def load_staged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight staged feeds, and count staged, rejected, ignored and stored rows per feed and symbol."""
    batches = staged_batches(Dataset(spark, data_dir))
    warehouse = Warehouse.for_one_run(spark)
    load_feeds(batches, warehouse)
    return first_load_report(batches, warehouse)


def load_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the depth levels and return the stored rows."""
    return _load_feed_table(Dataset(spark, data_dir), DEPTH).read()


def store_quotes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quotes and summarize each daily partition per symbol."""
    stored_quotes = with_receive_time(
        _load_feed_table(Dataset(spark, data_dir), BOOK_TICKER).scan()
    )
    return stored_quotes.groupBy("day", "symbol").agg(
        F.count("*").alias("n_quotes"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.min("order_book_update_id").alias("min_update_id"),
        F.max("order_book_update_id").alias("max_update_id"),
    )


def merge_landing_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged feeds, merge the landing logs into those tables and report merge statistics per feed."""
    warehouse, landing_batches = _prepare_merge_inputs(Dataset(spark, data_dir), FEEDS)
    return merge_feeds(landing_batches, warehouse)


def refresh_metrics_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tables and metrics from staged feeds, then merge in the landing logs; ``is_new`` flags added minutes."""
    warehouse, landing_batches = _prepare_merge_inputs(
        Dataset(spark, data_dir), METRIC_FEEDS
    )
    build_metrics(warehouse)
    return refresh_late_data(landing_batches, warehouse)


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 13 tables and report the data visible to readers per day, before and after merge and compaction."""
    warehouse, landing_batches = _prepare_merge_inputs(Dataset(spark, data_dir), FEEDS)
    build_metrics(warehouse)
    database = f"market_{uuid.uuid4().hex[:12]}"
    warehouse.publish(database)

    def snapshot_inventory(
        state: str, table_dfs: dict[str, DataFrame] | None = None
    ) -> DataFrame:
        table_dfs = table_dfs or {
            name: spark.table(f"{database}.{name}") for name in warehouse.tables()
        }
        return snapshot(
            table_inventory(table_dfs).select(F.lit(state).alias("state"), "*")
        )

    inventories = [snapshot_inventory("loaded")]
    pre_merge_dfs = {name: table.scan() for name, table in warehouse.tables().items()}
    refresh_late_data(landing_batches, warehouse)
    inventories += run_concurrently(
        spark,
        lambda: snapshot_inventory("merged"),
        lambda: snapshot_inventory("held", pre_merge_dfs),
    )
    compact_closed_days(warehouse)
    return union_all([*inventories, snapshot_inventory("compacted")])


def backfill_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trade history from a second collector and aggregate trades, tagging each trade with its source."""
    data = Dataset(spark, data_dir)
    inputs = data.staged(TRADE), data.second_trades(), data.staged(AGG_TRADE)
    return backfill.backfill_trades(
        *inputs, new_run_folder(spark, "backfill")
    ).trades.read()
