"""Track a job's read offsets in the landing logs, so that each run processes only new data.

Spark lists the log files as a DataFrame and joins it with the committed offsets. For plain logs, only the bytes after
the offset are parsed. Captured days already processed at their current completion marker are pruned from the listing.
"""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS
from tickloom.runtime import broadcast_if_small, snapshot_with_metrics, union_all
from tickloom.sources import landing as logs
from tickloom.sources.files import (
    write_json_version,
    read_latest_json,
    list_names,
    qualify_path,
)
from tickloom.sources.partitions import DAILY, ParquetTable
from tickloom.sources.tails import read_tails, find_replaced_files
from tickloom.sources.warehouse import Warehouse

_LEDGERS_DIR = "_ledgers"
_OFFSET_SCHEMA = (
    "path string, n_lines bigint, n_bytes bigint, ending binary, modified_ms bigint"
)
# Offsets are partitioned by the captured file's day, so only listed days are read. Plain logs use 1970-01-01.
_PARTITION_DAY_MS_SQL = f"coalesce(unix_date(try_cast(regexp_extract(path, '/day=([^/]+)/batch=', 1) AS date)), 0L) * {DAY_MS}"
_OFFSET_CHANGED_SQL = "n_bytes != from_bytes OR from_bytes != saved_bytes"
# A modified plain log that is at least as long as its offset has been either appended to or replaced.
_POSSIBLY_REPLACED_SQL = "ending IS NOT NULL AND (size > n_bytes OR size = n_bytes AND modified_ms != saved_ms)"


@dataclass(frozen=True)
class Backlog:
    """Log files (``path, size, modified_ms, saved_bytes, saved_ms, from_lines, from_bytes``) and unread data totals.

    If the bytes preceding a file's committed offset have changed, it is treated as replaced and read from the start.
    """

    files: DataFrame
    n_files: int
    n_plain_bytes: int
    n_captured_files: int
    seals: dict[str, str]

    def up_to(self, file_sizes: DataFrame) -> "Backlog":
        """Restrict the backlog to the files in ``file_sizes``, using the ``size`` given for each ``path``."""
        return replace(
            self,
            files=self.files.drop("size").join(
                file_sizes.select("path", "size"), "path"
            ),
            seals={},
        )


@dataclass(frozen=True)
class IncrementalBatch:
    """New ``records``, with ``progress`` holding each backlog file's end offsets (``n_lines`` and ``n_bytes``).

    Captured files are read in full and have a null ``n_lines``. ``days_ms`` lists the partitions with changed offsets.
    """

    records: DataFrame
    progress: DataFrame
    days_ms: list[int]
    seals: dict[str, str]

    def __bool__(self) -> bool:
        return bool(self.days_ms)


class LogOffsetStore:
    """Read offsets for one job and landing directory, stored alongside the job's output tables."""

    def __init__(self, warehouse: Warehouse, landing: str, job: str):
        self.spark = warehouse.spark
        self.landing = landing
        source_id = hashlib.sha256(
            qualify_path(self.spark, landing).encode()
        ).hexdigest()[:16]
        self.path = warehouse.path(f"{_LEDGERS_DIR}/{job}-{source_id}")
        self.positions = ParquetTable(
            self.spark,
            self.path,
            _OFFSET_SCHEMA,
            _PARTITION_DAY_MS_SQL,
            ["path"],
            DAILY,
            grace_s=0,
        )
        self._seals = f"{self.path}/_seals"

    def journal(self, schema: str) -> ParquetTable:
        """Return a table for additional job state, keyed by ``path``."""
        return ParquetTable(
            self.spark, f"{self.path}-journal", schema, "0", ["path"], DAILY, grace_s=0
        )

    def backlog(self) -> Backlog:
        """List log files regardless of age and look up their committed offsets."""
        # Read the completion markers first, so that the listing includes every file they cover.
        markers = logs.read_completion_markers(self.spark, self.landing)
        processed_markers = read_latest_json(self.spark, self._seals)
        listing = logs.list_log_metadata(
            self.spark,
            self.landing,
            [day for day, _ in markers.items() & processed_markers.items()],
        )
        listing, (days_ms,) = snapshot_with_metrics(
            listing, F.collect_set(F.expr(_PARTITION_DAY_MS_SQL))
        )
        offsets = self.positions.read(days_ms or []).withColumnRenamed(
            "modified_ms", "saved_ms"
        )
        file_offsets = self._mark_replaced(
            listing.join(offsets, "path", "left").fillna(0)
        )
        is_offset_valid = (F.col("n_bytes") <= F.col("size")) & ~F.col("replaced")
        start_offsets = (
            F.when(is_offset_valid, F.col(f"n_{unit}"))
            .otherwise(0)
            .alias(f"from_{unit}")
            for unit in ("lines", "bytes")
        )
        unread_bytes = F.col("size") - F.col("from_bytes")
        files, metrics = snapshot_with_metrics(
            file_offsets.select(
                *listing.columns,
                F.col("n_bytes").alias("saved_bytes"),
                "saved_ms",
                *start_offsets,
            ),
            F.count("*"),
            F.sum(F.when(logs.is_plain_log(), unread_bytes)),
            F.count_if(~logs.is_plain_log() & (unread_bytes > 0)),
        )
        return Backlog(files, *(metric or 0 for metric in metrics), markers)

    def read(self, backlog: Backlog) -> IncrementalBatch:
        """Read the complete lines after the committed offsets, without advancing the offsets."""
        pending_files = backlog.files.filter("size > from_bytes").select(
            "path", "size", "from_lines", "from_bytes"
        )
        captured_files = pending_files.filter(~logs.is_plain_log())
        captured_paths = (
            [row.path for row in captured_files.collect()]
            if backlog.n_captured_files
            else []
        )
        records = [logs.read_landing_csv(self.spark, self.landing, captured_paths)]
        if backlog.n_plain_bytes:
            lines, offset_deltas = read_tails(
                self.landing,
                pending_files.filter(logs.is_plain_log()),
                backlog.n_plain_bytes,
            )
            records.append(logs.parse_plain_lines(lines))
            progress = backlog.files.join(offset_deltas, "path", "left").fillna(0)
        else:
            progress = backlog.files.selectExpr(
                "*", "0L AS new_lines", "0L AS new_bytes", "binary(NULL) AS ending"
            )
        eof_offset = F.greatest("size", "from_bytes")
        end_offsets = {
            "n_lines": F.when(
                logs.is_plain_log(), F.col("from_lines") + F.col("new_lines")
            ),
            "n_bytes": F.when(
                logs.is_plain_log(), F.col("from_bytes") + F.col("new_bytes")
            ).otherwise(eof_offset),
        }
        changed_partitions = F.collect_set(
            F.expr(f"IF({_OFFSET_CHANGED_SQL}, {_PARTITION_DAY_MS_SQL}, NULL)")
        )
        progress, (days_ms,) = snapshot_with_metrics(
            progress.withColumns(end_offsets).drop("new_lines", "new_bytes"),
            changed_partitions,
        )
        return IncrementalBatch(
            union_all(records), progress, days_ms or [], backlog.seals
        )

    def advance(self, batch: IncrementalBatch) -> None:
        """Atomically commit a batch's end offsets. Call this only after its records are durably stored."""
        if batch:
            updated_offsets = batch.progress.filter(_OFFSET_CHANGED_SQL).select(
                self.positions.columns
            )
            unchanged_offsets = self.positions.read(batch.days_ms).join(
                updated_offsets, "path", "left_anti"
            )
            self.positions.overwrite(
                unchanged_offsets.union(updated_offsets), batch.days_ms
            )
        processed_markers = read_latest_json(self.spark, self._seals)
        if batch.seals.items() - processed_markers.items():
            write_json_version(self.spark, self._seals, processed_markers | batch.seals)

    def _mark_replaced(self, file_offsets: DataFrame) -> DataFrame:
        """Add a ``replaced`` flag for logs replaced by a different file. Unmodified logs are not opened."""
        file_offsets, (n_candidates,) = snapshot_with_metrics(
            file_offsets, F.count_if(F.expr(_POSSIBLY_REPLACED_SQL))
        )
        if not n_candidates:
            return file_offsets.withColumn("replaced", F.lit(False))
        replaced_files = find_replaced_files(
            self.landing, file_offsets.filter(_POSSIBLY_REPLACED_SQL), n_candidates
        ).withColumn("replaced", F.lit(True))
        return file_offsets.join(
            broadcast_if_small(replaced_files, n_candidates), "path", "left"
        ).fillna(False)


def list_superseded_ledgers(warehouse: Warehouse) -> list[str]:
    """List superseded versions of all ledgers and journals. Like old table versions, they can be deleted between runs."""
    spark = warehouse.spark
    ledgers_dir = warehouse.path(_LEDGERS_DIR)
    tables = (
        ParquetTable(spark, f"{ledgers_dir}/{name}", _OFFSET_SCHEMA, "0", [], DAILY)
        for name in list_names(spark, ledgers_dir)
    )
    return [version for table in tables for version in table.superseded()]
