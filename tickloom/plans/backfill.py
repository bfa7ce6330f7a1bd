"""Write a backfilled trade history alongside the captured one, with a table of the remaining gaps."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import AGG_TRADE, TRADE, Feed
from tickloom.operators.backfill import merge_trade_sources, recover_trades
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.operators.quality import trade_id_gaps
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import snapshot, temporary_snapshots, run_concurrently
from tickloom.sources.partitions import DAILY, ParquetTable

_TRADE_SCHEMA = (
    "symbol string, trade_id bigint, price double, quantity double, trade_time bigint, "
    "is_the_buyer_the_market_maker boolean, ts_ms bigint, source string"
)
_GAP_SCHEMA = (
    "symbol string, first_missing_id bigint, last_missing_id bigint, n_missing bigint, "
    "before_ts_ms bigint, after_ts_ms bigint"
)


class BackfilledHistory:
    """Backfill output tables: ``trades``, each tagged with its source, and the id ranges still ``missing``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.trades = ParquetTable(
            spark,
            f"{base_dir}/repaired_trades",
            _TRADE_SCHEMA,
            "ts_ms",
            ["symbol", "ts_ms", "trade_id"],
        )
        sort_cols = ["symbol", "first_missing_id"]
        self.missing = ParquetTable(
            spark,
            f"{base_dir}/missing_trades",
            _GAP_SCHEMA,
            "before_ts_ms",
            sort_cols,
            DAILY,
        )


def backfill_trades(
    captured: DataFrame, second: DataFrame, agg_trades: DataFrame, output_dir: str
) -> BackfilledHistory:
    """Backfill the captured trades from a second collector and from aggregate trades, and write the result.

    Inputs may be staged or keyed rows and are not modified. Each is deduplicated to the first arrival per key, which
    is used only if its price and quantity are positive. Each table is replaced atomically, so reruns are idempotent,
    even after an interruption.
    """

    def deduplicate(df: DataFrame, feed: Feed) -> DataFrame:
        return deduplicate_by_arrival(df.select(feed.columns), feed)

    history = BackfilledHistory(captured.sparkSession, output_dir)
    with temporary_snapshots():
        merged = snapshot(
            merge_trade_sources(
                deduplicate(captured, TRADE), deduplicate(second, TRADE)
            )
        )
        backfilled = merged.unionByName(
            snapshot(recover_trades(deduplicate(agg_trades, AGG_TRADE), merged))
        )
        run_concurrently(
            captured.sparkSession,
            lambda: history.trades.overwrite(with_receive_time(backfilled)),
            lambda: history.missing.overwrite(trade_id_gaps(backfilled)),
        )
    return history
