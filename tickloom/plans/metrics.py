"""Build the five minute tables from all ticks, or incrementally refresh the minutes affected by new rows."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import BOOK_TICKER, DEPTH, METRIC_FEEDS, TICKER, TRADE, Feed
from tickloom.operators import minutes
from tickloom.operators.keyed import filter_valid_rows, enforce_key
from tickloom.operators.labels import horizon_mid
from tickloom.operators.series import MINUTE_KEY
from tickloom.operators.ticks import valid_ticks, with_receive_time
from tickloom.plans.load import Batches, load_feeds
from tickloom.runtime import map_concurrently, snapshot, union_all
from tickloom.sources.tables import MinuteSet, MinuteTable
from tickloom.sources.warehouse import MINUTE_TABLES, Warehouse

Ticks = Callable[[Feed], DataFrame]


class SummarySpec(NamedTuple):
    """The name of a feed's minute table and the function that computes it from the feed's ticks."""

    table: str
    compute: Callable[[DataFrame], DataFrame]


class RefreshResult(NamedTuple):
    """The minutes written by a refresh, and the keys of those whose inputs changed."""

    written: MinuteSet
    affected: DataFrame

    def flagged(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``affected`` column marking the minute rows affected by the refresh."""
        affected_flags = self.affected.withColumn("affected", F.lit(True))
        return df.join(affected_flags, MINUTE_KEY, "left").fillna({"affected": False})


SUMMARIES = {
    TRADE: SummarySpec("minute_trades", minutes.minute_trades),
    BOOK_TICKER: SummarySpec("spreads", horizon_mid),
    DEPTH: SummarySpec("book_imbalance", minutes.book_imbalance),
    TICKER: SummarySpec("rolling_vol_5m", minutes.rolling_vol_5m),
}


def summary_table(warehouse: Warehouse, feed: Feed) -> MinuteTable:
    return warehouse.minute_table(SUMMARIES[feed].table)


def build_metrics(warehouse: Warehouse, read_ticks: Ticks | None = None) -> None:
    """Upsert all five minute tables, reading from the warehouse's feed tables unless ``read_ticks`` is given."""
    read_ticks = read_ticks or warehouse.ticks
    for name in MINUTE_TABLES:
        warehouse.minute_table(name).ensure()

    def build_summary(feed: Feed) -> DataFrame:
        table = summary_table(warehouse, feed)
        table.upsert(SUMMARIES[feed].compute(read_ticks(feed)), grouped=True)
        return table.read()

    summaries = map_concurrently(warehouse.spark, build_summary, METRIC_FEEDS)
    warehouse.minute_table("features_minute").upsert(
        minutes.features_minute(*summaries), grouped=True
    )


def upsert_with_actions(table: MinuteTable, updates: DataFrame) -> DataFrame:
    """Upsert recomputed minutes; return the table with each row's ``action``: kept, replaced or inserted."""
    updates, written_minutes = MinuteSet.behind(enforce_key(updates, MINUTE_KEY))
    replaced = table.at(written_minutes).select(
        *MINUTE_KEY, F.lit("replaced").alias("action")
    )
    actions = snapshot(
        written_minutes.keys.join(replaced, MINUTE_KEY, "left").fillna(
            {"action": "inserted"}
        )
    )
    table.replace(written_minutes, updates)
    return table.read().join(actions, MINUTE_KEY, "left").fillna({"action": "kept"})


def refresh_volatility(
    table: MinuteTable, tickers: DataFrame, changed_minutes: MinuteSet
) -> RefreshResult:
    """Recompute each changed minute from its full set of tickers, along with the five rows that follow it."""
    if table.is_new():
        table.upsert(minutes.rolling_vol_5m(tickers), grouped=True)
        return RefreshResult(changed_minutes, table.read().select(*MINUTE_KEY))
    closes = minutes.minute_close(tickers)
    written_minutes = changed_minutes
    affected_keys = []
    for minute_range in changed_minutes.stretches():
        existing_rows, _ = table.around(
            minute_range, minutes.VOLATILITY_ROWS, minutes.VOLATILITY_ROWS
        )
        range_closes = closes.filter(
            F.col("bucket_ms").between(minute_range.first_ms, minute_range.last_ms)
        )
        updates, dependent_minutes = MinuteSet.behind(
            minutes.recompute_volatility(
                existing_rows, range_closes, minute_range.members
            )
        )
        table.revise(minute_range | dependent_minutes, updates)
        written_minutes |= dependent_minutes
        affected_keys.append(updates.filter("affected").select(*MINUTE_KEY))
    return RefreshResult(written_minutes, union_all(affected_keys).distinct())


def refresh_summary(
    warehouse: Warehouse, feed: Feed, feed_rows: DataFrame, changed_minutes: MinuteSet
) -> MinuteSet:
    """Refresh a feed's minute table from all deduplicated rows in the changed minutes; return the minutes written."""
    table = summary_table(warehouse, feed)
    ticks = valid_ticks(feed_rows, feed)
    if not changed_minutes.size:
        return changed_minutes
    if feed is TICKER:
        return refresh_volatility(table, ticks, changed_minutes).written
    table.revise(changed_minutes, SUMMARIES[feed].compute(ticks))
    return changed_minutes


def refresh_features_minute(warehouse: Warehouse, changed_minutes: MinuteSet) -> None:
    """Refresh ``features_minute`` by rejoining the four minute tables for the changed minutes."""
    summaries = (
        summary_table(warehouse, feed).at(changed_minutes) for feed in METRIC_FEEDS
    )
    warehouse.minute_table("features_minute").revise(
        changed_minutes, minutes.features_minute(*summaries)
    )


def refresh_late_data(batches: Batches, warehouse: Warehouse) -> DataFrame:
    """Load new rows, including arbitrarily late data, and incrementally refresh the minute tables.

    The minutes to refresh are derived from the input batches rather than the inserted rows, so a rerun completes
    an interrupted refresh. Returns ``features_minute`` with ``is_new`` marking the rows added by this run.
    """
    load_feeds(batches, warehouse)

    def refresh_feed(feed: Feed) -> MinuteSet:
        batch_minutes = MinuteSet.of(
            with_receive_time(filter_valid_rows(batches[feed], feed))
        )
        return refresh_summary(
            warehouse, feed, warehouse.feed_table(feed).at(batch_minutes), batch_minutes
        )

    features_table = warehouse.minute_table("features_minute")
    written_minutes = map_concurrently(
        warehouse.spark,
        refresh_feed,
        (feed for feed in METRIC_FEEDS if feed in batches),
    )
    if not written_minutes:
        return features_table.read().withColumn("is_new", F.lit(False))
    changed_minutes = reduce(or_, written_minutes)
    new_keys = snapshot(
        changed_minutes.keys.join(
            features_table.at(changed_minutes), MINUTE_KEY, "left_anti"
        ).withColumn("is_new", F.lit(True))
    )
    refresh_features_minute(warehouse, changed_minutes)
    return (
        features_table.read()
        .join(new_keys, MINUTE_KEY, "left")
        .fillna({"is_new": False})
    )
