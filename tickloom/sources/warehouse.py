"""Access to the tables stored under a warehouse root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, Feed
from tickloom.operators.ticks import valid_ticks
from tickloom.runtime import map_concurrently, new_run_folder
from tickloom.sources.catalog import create_database
from tickloom.sources.files import qualify_path
from tickloom.sources.partitions import GRACE_PERIOD_S, ParquetTable
from tickloom.sources.tables import FeedTable, MinuteTable, RejectTable, SymbolTable

# Schemas of the five minute-level tables, excluding the key columns symbol and bucket_ms.
MINUTE_TABLES = {
    "minute_trades": (
        "n_trades bigint, qty_sum double, vwap double, first_ts_ms bigint, last_ts_ms bigint, "
        "taker_buy_qty double, taker_sell_qty double"
    ),
    "spreads": (
        "best_bid double, best_ask double, spread double, mid double, src_ts_ms bigint, "
        "bid_qty double, ask_qty double, order_book_update_id bigint, horizon_mid double"
    ),
    "book_imbalance": "bid_qty_1s double, ask_qty_1s double, imb double, last_ts_ms bigint",
    "rolling_vol_5m": "px_close double, ret double, vol5m double",
    "features_minute": (
        "n_trades bigint, qty_sum double, vwap double, imb double, spread double, mid double, vol5m double"
    ),
}
# Two tables are also exposed as views named after their source logs.
_LOG_ALIASES = {"bookTicker": "book_ticker", "events": "depth"}
_REQUIRED_COLUMNS = {"minute_trades": ("n_trades", "qty_sum")}


@dataclass(frozen=True)
class Warehouse:
    """Eight keyed feed tables, five minute-level tables and a rejected-rows table, each in a directory named after it.

    A reader opened before a write keeps a valid snapshot for ``grace_s`` seconds after that write.
    """

    spark: SparkSession
    root: str
    grace_s: float = GRACE_PERIOD_S

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, grace_s: float = GRACE_PERIOD_S
    ) -> "Warehouse":
        """Create an empty warehouse under the session's shared directory."""
        return cls(spark, new_run_folder(spark, "tables"), grace_s)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def feed_table(self, feed: Feed) -> FeedTable:
        return FeedTable(self.spark, self.path(feed.name), feed, self.grace_s)

    def minute_table(self, name: str, value_schema: str | None = None) -> MinuteTable:
        """Return a built-in minute table, or a job-specific one with the given non-key columns."""
        value_schema = value_schema or MINUTE_TABLES[name]
        required = _REQUIRED_COLUMNS.get(name, ())
        return MinuteTable(
            self.spark, self.path(name), value_schema, required, grace_s=self.grace_s
        )

    def symbol_table(self, name: str, value_schema: str) -> SymbolTable:
        return SymbolTable(self.spark, self.path(name), value_schema, self.grace_s)

    def rejects(self) -> RejectTable:
        return RejectTable(self.spark, self.path("rejected_rows"))

    def ticks(self, feed: Feed) -> DataFrame:
        """Read the valid ticks from a feed's table."""
        return valid_ticks(self.feed_table(feed).read(), feed)

    def tables(self) -> dict[str, ParquetTable]:
        """Return the eight feed tables and five minute-level tables by name."""
        feed_tables = {feed.name: self.feed_table(feed) for feed in FEEDS}
        return feed_tables | {name: self.minute_table(name) for name in MINUTE_TABLES}

    def publish(self, database: str) -> None:
        """Register all thirteen tables in a database of the session's catalog, creating any that are missing.

        Loads, refreshes, streams and compaction then keep the entries in sync, in this process and any later one that
        uses the same catalog. Publishing is idempotent, and retrying completes an interrupted run.
        """
        create_database(
            self.spark,
            database,
            qualify_path(self.spark, self.path(f"_databases/{database}")),
        )
        tables = self.tables()
        map_concurrently(
            self.spark, lambda name: tables[name].publish(f"{database}.{name}"), tables
        )

    def update_names(self) -> None:
        """Sync catalog entries with writes made through other catalogs. Cheap enough to call before every query."""
        map_concurrently(self.spark, ParquetTable.update_names, self.tables().values())

    def restore_names(self) -> None:
        """Republish previously published databases that are missing, e.g. in a new session without a metastore."""
        for database in {
            name.partition(".")[0]
            for table in self.tables().values()
            for name in table.names()
        }:
            if not self.spark.catalog.databaseExists(f"`{database}`"):
                self.publish(database)

    def register_views(self) -> None:
        """Register a snapshot of each table as a temp view for ``spark.sql``, with ``day`` for partition pruning."""
        tables = self.tables() | {"rejected_rows": self.rejects()}
        tables |= {alias: tables[name] for alias, name in _LOG_ALIASES.items()}
        for name, table in tables.items():
            table.scan().createOrReplaceTempView(name)
