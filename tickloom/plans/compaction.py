"""Compact the small files that live capture writes to the keyed tables."""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import FEEDS
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import map_concurrently, union_all
from tickloom.sources.tables import FeedTable
from tickloom.sources.warehouse import Warehouse


def compact_closed_days(warehouse: Warehouse) -> DataFrame:
    """Compact all days before the latest day in any feed, and return row and file counts per feed and day.

    Row data is unchanged. After an interruption at any step, readers still see each row exactly once, and a rerun
    completes the compaction.
    """
    tables = [warehouse.feed_table(feed) for feed in FEEDS]
    file_counts_before = [_files_per_day(table) for table in tables]
    open_day = max(
        (day for daily_counts in file_counts_before for day in daily_counts), default=""
    )
    map_concurrently(warehouse.spark, lambda table: table.compact(open_day), tables)

    day = F.col("day").cast("string")

    def lookup_file_count(counts: list[Counter[str]]) -> Column:
        counts_json = json.dumps(
            {feed.name: daily_counts for feed, daily_counts in zip(FEEDS, counts)}
        )
        return F.from_json(F.lit(counts_json), "map<string, map<string, bigint>>")[
            F.col("feed")
        ][day]

    stored_df = union_all(
        with_receive_time(table.scan()).select(
            F.lit(table.feed.name).alias("feed"), "day", "symbol", "ts_ms"
        )
        for table in tables
    )
    return stored_df.groupBy("feed", "day").agg(
        (day < open_day).alias("is_closed"),
        F.count("*").alias("n_rows"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        lookup_file_count(file_counts_before).alias("files_before"),
        lookup_file_count([_files_per_day(table) for table in tables]).alias(
            "files_after"
        ),
    )


def _files_per_day(table: FeedTable) -> Counter[str]:
    return Counter(
        partition.partition("/")[0].removeprefix("day=")
        for partition in table.file_counts().elements()
    )
