"""Incrementally load CSV logs into the keyed tables while the collector is still appending to the logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import Feed
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.runtime import (
    cached,
    map_concurrently,
    snapshot_with_metrics,
    snapshot,
    temporary_snapshots,
    run_concurrently,
    union_all,
)
from tickloom.sources.landing import (
    LOG_FEEDS,
    loading_reject_reason,
    parse_valid_records,
)
from tickloom.sources.ledger import Backlog, IncrementalBatch, LogOffsetStore
from tickloom.sources.partitions import UNDIVIDED, ParquetTable
from tickloom.sources.warehouse import Warehouse

OUTCOMES = ["n_failed", "n_repeats", "n_stored"]
_SOURCE_LINE_KEY = ["path", "line_no"]
_FAILED_LINE_SCHEMA = "path string, line_no bigint, reason string, line_text string"
_PLANNED_FILE_SCHEMA = (
    "path string, saved_bytes bigint, saved_ms bigint, from_bytes bigint, size bigint, "
    "n_failed bigint, n_repeats bigint, n_stored bigint"
)


class LogFollower:
    """Tail CSV logs, loading newly completed lines on each pass and quarantining invalid ones.

    Each pass records its byte ranges and outcome counts in a write-ahead journal, writes to the tables, and commits
    the file offsets last. If it is interrupted, the next pass replays the same byte ranges first and reports the
    counts from the journal, so no line is lost, stored twice or counted as a duplicate of itself.
    """

    def __init__(self, landing: str, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.ledger = LogOffsetStore(warehouse, landing, "follow")
        self.journal = self.ledger.journal(_PLANNED_FILE_SCHEMA)
        self.quarantine = ParquetTable(
            self.spark,
            warehouse.path("quarantine"),
            _FAILED_LINE_SCHEMA,
            "0",
            _SOURCE_LINE_KEY,
            UNDIVIDED,
        )

    def run_pass(self) -> DataFrame:
        """Process the backlog and return one row of statistics per listed log file.

        ``n_lines`` and ``n_bytes`` are cumulative totals of complete lines; ``n_waiting_bytes`` counts trailing bytes.
        Each non-header line in this pass counts towards ``n_failed`` (invalid), ``n_stored`` (new key) or
        ``n_repeats`` (duplicate key). Nothing is written if there are no new complete lines.
        """
        with temporary_snapshots() as retain:
            backlog = self.ledger.backlog()
            uncommitted, (n_uncommitted,) = snapshot_with_metrics(
                self._unfinished(backlog), F.count("*")
            )
            if n_uncommitted:
                self._load(self.ledger.read(backlog.up_to(uncommitted)), resumed=True)
                backlog = self.ledger.backlog()
            batch = self.ledger.read(backlog)
            if batch:
                outcomes = uncommitted.unionByName(self._load(batch))
            else:
                outcomes = uncommitted
                self.ledger.advance(batch)
            totals = outcomes.groupBy("path").agg(
                *(F.sum(name).alias(name) for name in OUTCOMES)
            )
            file_progress = batch.progress.selectExpr(
                "path", "n_lines", "n_bytes", "size - n_bytes AS n_waiting_bytes"
            )
            return retain(
                snapshot(file_progress.join(totals, "path", "left").fillna(0, OUTCOMES))
            )

    def _unfinished(self, backlog: Backlog) -> DataFrame:
        """Return the journal entries for files whose committed offsets have not advanced."""
        join_keys = ["path", "saved_bytes", "saved_ms", "from_bytes"]
        uncommitted = self.journal.read().join(
            backlog.files.select(*join_keys, F.col("size").alias("size_now")), join_keys
        )
        return uncommitted.filter("size <= size_now").drop("size_now")

    def _load(self, batch: IncrementalBatch, resumed: bool = False) -> DataFrame:
        """Load an incremental batch, commit its offsets and return its journal entries."""
        with cached(
            batch.records.withColumn("reason", loading_reject_reason())
        ) as checked_records:
            count_exprs = F.count("*").alias("n_records"), F.count("reason").alias(
                "n_failed"
            )
            counts_by_file = checked_records.groupBy("path", "log_name").agg(
                *count_exprs
            )
            counts_by_file, (log_names, n_failed) = snapshot_with_metrics(
                counts_by_file, F.collect_set("log_name"), F.sum("n_failed")
            )
            feeds = list({LOG_FEEDS[log] for log in log_names or ()})
            new_rows = dict(
                zip(
                    feeds,
                    map_concurrently(
                        self.spark, partial(self._new_rows, checked_records), feeds
                    ),
                )
            )
            journal_entries = self._plan(batch, counts_by_file, list(new_rows.values()))
            if not resumed:
                self.journal.overwrite(journal_entries)

            write_tasks = [
                partial(self.warehouse.feed_table(feed).append, rows)
                for feed, rows in new_rows.items()
            ]
            if n_failed:
                write_tasks.append(
                    partial(
                        self._set_aside,
                        checked_records.dropna(subset="reason"),
                        resumed,
                    )
                )
            run_concurrently(self.spark, *write_tasks)
        self.ledger.advance(batch)
        return journal_entries

    def _new_rows(self, checked_records: DataFrame, feed: Feed) -> DataFrame:
        """Return the earliest record for each key not yet in the feed's table, breaking ties by path and line number."""
        valid_records = parse_valid_records(
            checked_records, feed, _SOURCE_LINE_KEY, F.col("reason")
        ).select(*feed.columns, *_SOURCE_LINE_KEY)
        existing_rows = self.warehouse.feed_table(feed).near(valid_records)
        return snapshot(
            deduplicate_by_arrival(valid_records, feed).join(
                existing_rows, list(feed.key), "left_anti"
            )
        )

    def _plan(
        self,
        batch: IncrementalBatch,
        counts_by_file: DataFrame,
        new_rows: list[DataFrame],
    ) -> DataFrame:
        stored_counters = (
            rows.select("path", F.lit(1).alias("n_stored")) for rows in new_rows
        )
        grouped_counts = union_all(
            [counts_by_file.withColumn("n_stored", F.lit(0)), *stored_counters]
        ).groupBy("path")
        totals = grouped_counts.agg(
            *(F.sum(name).alias(name) for name in ("n_records", "n_failed", "n_stored"))
        )
        totals = totals.withColumn(
            "n_repeats", F.expr("n_records - n_failed - n_stored")
        )
        return batch.progress.join(totals, "path").select(self.journal.columns)

    def _set_aside(self, rejected_lines: DataFrame, resumed: bool) -> None:
        rejected_lines = rejected_lines.select(self.quarantine.columns)
        self.quarantine.append(
            rejected_lines.exceptAll(self.quarantine.read())
            if resumed
            else rejected_lines
        )


def follow_logs(landing: str, warehouse: Warehouse) -> DataFrame:
    """Run a single ``LogFollower`` pass."""
    return LogFollower(landing, warehouse).run_pass()
