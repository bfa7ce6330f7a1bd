"""Parse CSV logs into staging tables and load the staged data into keyed tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import FEEDS, Feed
from tickloom.functions.clock import receive_ms
from tickloom.operators.keyed import (
    filter_valid_rows,
    check_constraints,
    deduplicate_by_arrival,
    rejected_rows,
)
from tickloom.plans.audit import quarantine_lines
from tickloom.runtime import (
    cached,
    map_concurrently,
    create_small_dataframe,
    snapshot,
    run_concurrently,
    union_all,
)
from tickloom.sources.dataset import Dataset
from tickloom.sources.frames import decoded
from tickloom.sources.landing import (
    get_rejected_lines,
    find_logs,
    feed_property_sql,
    read_landing_csv,
    staging_reject_reason,
    parse_valid_records,
)
from tickloom.sources.tables import FeedTable
from tickloom.sources.warehouse import Warehouse

Batches = Mapping[Feed, DataFrame]


def rejected_lines_path(staging: Dataset) -> str:
    return f"{staging.folder}/rejected_lines.parquet"


def stage_logs(
    records: DataFrame,
    staging: Dataset,
    feeds: tuple[Feed, ...] = FEEDS,
    captured: bool = False,
) -> None:
    """Overwrite the staging tables with parsed log records and write rejected lines separately.

    If all records come from ``captured`` files, each feed can scan only its own files, so no caching is needed.
    """
    feed_records = records.filter(
        F.col("log_name").isin([log for feed in feeds for log in feed.logs])
    )
    reject_reason = F.col("reason")
    checked_records = feed_records.withColumn("reason", staging_reject_reason())
    if captured:
        reject_counts = map_concurrently(
            staging.spark, partial(_stage_feed, checked_records, staging), feeds
        )
        # The capture stage writes complete lines, so logs rarely need a second scan for rejected lines.
        logs_to_rescan = [
            log for feed, n in zip(feeds, reject_counts) if n for log in feed.logs
        ]
        rejected_lines = get_rejected_lines(
            checked_records.filter(F.col("log_name").isin(logs_to_rescan)),
            reject_reason,
        )
        rejected_lines.write.mode("overwrite").parquet(rejected_lines_path(staging))
        return
    # Cache so each line is split and validated once. Rows are clustered by log, so each writer skips most
    # cached blocks of other feeds.
    with cached(
        checked_records.withColumn(
            "line_text", F.when(reject_reason.isNotNull(), F.col("line_text"))
        )
    ) as cached_records:
        outputs = {
            staging.staged_path(feed): parse_valid_records(
                cached_records, feed, fault=reject_reason
            )
            for feed in feeds
        }
        _overwrite_all(
            staging.spark,
            outputs
            | {
                rejected_lines_path(staging): get_rejected_lines(
                    cached_records, reject_reason
                )
            },
        )


def _stage_feed(checked_records: DataFrame, staging: Dataset, feed: Feed) -> int:
    """Overwrite a feed's staging table with its valid records and return the reject count observed during the write."""
    observation = Observation()
    feed_records = checked_records.filter(F.col("log_name").isin(*feed.logs)).select(
        "log_name", "fields", "reason"
    )
    valid_records = parse_valid_records(
        feed_records.observe(observation, F.count("reason").alias("n")),
        feed,
        fault=F.col("reason"),
    )
    valid_records.write.mode("overwrite").parquet(staging.staged_path(feed))
    return observation.get["n"]


def stage_frames(
    frames: DataFrame, staging: Dataset, feeds: tuple[Feed, ...] = FEEDS
) -> None:
    """Decode a batch of frames and overwrite the staging tables directly, bypassing the CSV logs."""
    with decoded(frames, feeds) as rows_by_feed:
        _overwrite_all(
            staging.spark,
            {staging.staged_path(feed): rows_by_feed[feed] for feed in feeds},
        )


def _overwrite_all(spark: SparkSession, outputs: Mapping[str, DataFrame]) -> None:
    map_concurrently(
        spark, lambda path: outputs[path].write.mode("overwrite").parquet(path), outputs
    )


def staged_batches(staging: Dataset, feeds: tuple[Feed, ...] = FEEDS) -> Batches:
    return {feed: staging.staged(feed) for feed in feeds}


def load_feeds(batches: Batches, warehouse: Warehouse) -> None:
    """Insert rows with new keys into each feed's table and save the rejected rows. The load is idempotent."""

    def insert_batch(feed: Feed) -> None:
        table = warehouse.feed_table(feed)
        table.ensure()
        table.insert_ignore(batches[feed])

    def write_rejects() -> None:
        warehouse.rejects().add(
            union_all(rejected_rows(batch, feed) for feed, batch in batches.items())
        )

    run_concurrently(
        warehouse.spark,
        write_rejects,
        *(partial(insert_batch, feed) for feed in batches),
    )


def load_log_folder(landing: str, warehouse: Warehouse) -> DataFrame:
    """Load a log directory and return one audit row per line: ``path, line_no, outcome, stored_path, stored_line_no``.

    For each key within the directory, the first arrival has the outcome ``stored`` and its duplicates ``repeat``; all
    reference the first arrival. Rejected lines have their reject reason as the outcome and overwrite the
    ``quarantined_lines`` table.
    """
    spark = warehouse.spark
    lineage_cols = ["path", "line_no"]
    records = read_landing_csv(spark, landing, find_logs(spark, landing))

    def parse_feed_records(feed: Feed) -> DataFrame:
        return snapshot(
            filter_valid_rows(
                parse_valid_records(records, feed, keep=lineage_cols), feed
            ).select(*feed.columns, *lineage_cols)
        )

    rejected_lines, *parsed_batches = run_concurrently(
        spark,
        partial(quarantine_lines, records, warehouse.root),
        *(partial(parse_feed_records, feed) for feed in FEEDS),
    )
    load_feeds(
        {feed: batch.drop(*lineage_cols) for feed, batch in zip(FEEDS, parsed_batches)},
        warehouse,
    )
    is_stored = (F.col("path") == F.col("stored_path")) & F.col("line_no").eqNullSafe(
        F.col("stored_line_no")
    )
    outcome = F.when(is_stored, "stored").otherwise("repeat").alias("outcome")
    audit_dfs = [rejected_lines.select(*lineage_cols, F.col("reason").alias("outcome"))]
    for feed, batch in zip(FEEDS, parsed_batches):
        first_arrivals = (
            deduplicate_by_arrival(batch, feed)
            .select(*feed.key, *lineage_cols)
            .toDF(*feed.key, "stored_path", "stored_line_no")
        )
        audit_dfs.append(
            batch.join(first_arrivals, list(feed.key)).select(
                *lineage_cols, outcome, "stored_path", "stored_line_no"
            )
        )
    return union_all(audit_dfs)


def _to_counter_rows(
    df: DataFrame, feed: Feed, counter_col: str, *columns: Column | str
) -> DataFrame:
    """Project each row to the feed name, ``counter_col`` set to 1, and any extra ``columns``."""
    return df.select(
        F.lit(feed.name).alias("feed"), F.lit(1).alias(counter_col), *columns
    )


def _sum_counters_per_feed(
    counter_dfs: list[DataFrame], counter_cols: list[str]
) -> DataFrame:
    """Sum the counter columns per feed, returning zeros for feeds with no rows."""
    all_feeds = create_small_dataframe(
        counter_dfs[0].sparkSession, [(feed.name,) for feed in FEEDS], "feed string"
    )
    sum_exprs = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counter_cols)
    return union_all([all_feeds, *counter_dfs]).groupBy("feed").agg(*sum_exprs)


def staging_report(staging: Dataset) -> DataFrame:
    """Summarize the staging output per feed: lines read, rejected and staged, and null values in staged rows."""
    rejected_lines = staging.spark.read.schema("log_name string").parquet(
        rejected_lines_path(staging)
    )
    counter_dfs = [
        rejected_lines.selectExpr(
            f"{feed_property_sql(lambda feed: feed.name)} AS feed", "1 AS n_rejected"
        )
    ]
    for feed in FEEDS:
        null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in feed.columns))
        counter_dfs.append(
            _to_counter_rows(
                staging.staged(feed),
                feed,
                "n_staged",
                null_count.alias("n_null_values"),
            )
        )
    counter_cols = ["n_rejected", "n_staged", "n_null_values"]
    n_lines = F.col("n_rejected") + F.col("n_staged")
    return _sum_counters_per_feed(counter_dfs, counter_cols).select(
        "feed", n_lines.alias("n_lines"), *counter_cols
    )


def first_load_report(batches: Batches, warehouse: Warehouse) -> DataFrame:
    """Return load statistics per feed and symbol ('' if null). Assumes the batches were loaded into empty tables."""
    counter_dfs = []
    for feed, batch in batches.items():
        receive_time = receive_ms(F.col("recv_unix")).alias("ts_ms")
        counter_dfs += [
            _to_counter_rows(
                check_constraints(batch, feed), feed, "staged", "symbol", "reason"
            ),
            _to_counter_rows(
                warehouse.feed_table(feed).read(),
                feed,
                "stored",
                "symbol",
                receive_time,
            ),
        ]
    return (
        union_all(counter_dfs)
        .groupBy("feed", F.coalesce("symbol", F.lit("")).alias("symbol"))
        .agg(
            F.count("staged").alias("n_staged"),
            F.count("reason").alias("n_rejected"),
            (F.count("staged") - F.count("reason") - F.count("stored")).alias(
                "n_ignored"
            ),
            F.count("stored").alias("n_stored"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def _merge_key(feed: Feed) -> list[Column | str]:
    """Return the feed's key columns, with the ID column aliased to ``id`` so it matches across feeds."""
    return ["symbol", F.col(feed.id_column).alias("id"), *feed.key[2:]]


def merge_feeds(batches: Batches, warehouse: Warehouse) -> DataFrame:
    """Merge the batches into existing tables and return a per-feed reconciliation of row counts before and after.

    A load inserts exactly the missing keys, so the newly added files are enough to determine which batch rows
    already existed. Existing row counts are read from the Parquet footers.
    """
    spark = warehouse.spark
    tables = {feed: warehouse.feed_table(feed) for feed in batches}

    def count_existing_rows(feed: Feed) -> DataFrame:
        return (
            tables[feed]
            .row_counts()
            .select(F.lit(feed.name).alias("feed"), F.col("n_rows").alias("n_before"))
        )

    counts_before = map_concurrently(spark, count_existing_rows, batches)
    existing_files = dict(
        zip(tables, map_concurrently(spark, FeedTable.data_files, tables.values()))
    )
    load_feeds(batches, warehouse)

    def build_counter_rows(feed: Feed) -> DataFrame:
        incoming = _to_counter_rows(
            check_constraints(batches[feed], feed),
            feed,
            "offered",
            *_merge_key(feed),
            "reason",
        )
        inserted = _to_counter_rows(
            tables[feed].read_added(existing_files[feed]),
            feed,
            "inserted",
            *_merge_key(feed),
        )
        return union_all([incoming, inserted])

    counter_rows = union_all(map_concurrently(spark, build_counter_rows, batches))
    counts_by_key = counter_rows.groupBy(
        *(
            name
            for name in counter_rows.columns
            if name not in ("offered", "reason", "inserted")
        )
    ).agg(
        F.count("offered").alias("n_batch"),
        F.count("reason").alias("n_null_key"),
        F.when(F.count("inserted") == 0, F.count("offered") - F.count("reason")).alias(
            "n_known"
        ),
        F.count("inserted").alias("n_inserted"),
    )
    counter_cols = ["n_batch", "n_null_key", "n_known", "n_inserted"]
    totals = _sum_counters_per_feed(
        [counts_by_key.select("feed", *counter_cols), *counts_before],
        ["n_before", *counter_cols],
    )
    return totals.withColumn("n_after", F.col("n_before") + F.col("n_inserted"))
