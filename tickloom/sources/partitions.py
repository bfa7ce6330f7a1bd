"""Partitioned Parquet tables that support reads during a write and tolerate interrupted writes.

Each partition, such as ``day=2024-01-31/hour=09``, contains ``version=`` directories that Spark writes to directly.
Readers use the latest committed version. An overwrite assigns one new version to all affected partitions and hides it
behind a ``_pending-`` marker. Deleting the marker commits them all atomically. Each table assumes a single writer.

A superseded version is retained for a grace period so that active readers can finish. Once it expires, the process that
wrote it deletes it during a later write. ``superseded`` lists the versions left behind by other runs.

A published table gets a new random ``_stamp`` before and after each write. Each catalog stores the stamp from its last
sync, which lets it detect both interrupted writes and writes by processes that use a different catalog.
"""

import posixpath
import secrets
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, HOUR_MS
from tickloom.runtime import (
    footer_count_session,
    snapshot_with_metrics,
    create_small_dataframe,
)
from tickloom.sources import files
from tickloom.sources.catalog import CatalogTable

# Partition layouts, as ``strftime`` patterns for the partition path. Paths sort chronologically.
HOURLY = "day=%Y-%m-%d/hour=%H"
DAILY = "day=%Y-%m-%d"
UNDIVIDED = "state=current"
GRACE_PERIOD_S = 3600
_PARTITION_COLUMN_TYPES = {"day": "date", "hour": "string", "state": "string"}
_PENDING = "_pending-"
_NAMED = "_named-"
_STAMP = "_stamp"
_TIMESTAMP_BYTES = 8
_FIRST_VERSION = "0"
# Listing up to this many days is cheaper than scanning the input to find the affected hours.
_SMALL_DAY_COUNT = 3
_MAX_DAY_MS = (date.max - date(1970, 1, 1)).days * DAY_MS

# Maps each table path to the version directories superseded by this process and their expiry times.
_superseded_at: dict[str, dict[str, float]] = defaultdict(dict)


def partition_hour_sql(time_ms: str) -> str:
    """Return SQL for the start of the UTC hour, clamped to 1970-9999 so out-of-range timestamps get a partition."""
    return f"(bigint(least(greatest({time_ms}, 0), {_MAX_DAY_MS})) div {HOUR_MS} * {HOUR_MS})"


def partition_day_sql(time_ms: str) -> str:
    """Return SQL for the UTC date of the partition hour."""
    return f"date_from_unix_date(int({partition_hour_sql(time_ms)} div {DAY_MS}))"


class ParquetTable:
    """A partitioned, sorted Parquet table with a declared schema. ``time_ms`` is the SQL for a row's timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_ms: str,
        sort_columns: Sequence[str],
        layout: str = HOURLY,
        grace_s: float = GRACE_PERIOD_S,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.grace_s = grace_s
        self._types = dict(column.split() for column in schema.split(","))
        self.columns = list(self._types)
        self._day = partition_day_sql(time_ms)
        self._hour = partition_hour_sql(time_ms)
        self._order = sort_columns
        self._layout = layout
        self._levels = {
            name: dtype
            for name, dtype in _PARTITION_COLUMN_TYPES.items()
            if f"{name}=" in layout
        }

    def ensure(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_folder(self.spark, self.path)

    def publish(self, name: str) -> None:
        """Register the table in the session's catalog as ``database.table``, or sync the existing entry.

        The name is recorded in the table directory, so any later writer whose catalog has the entry keeps it in sync.
        """
        entry = CatalogTable(
            self.spark, name, files.qualify_path(self.spark, self.path)
        )
        self.ensure()
        entry.create(self.schema, self._levels)
        if name not in self.names():
            files.write_bytes(self.spark, f"{self.path}/{_NAMED}{name}", b"")
        self._catch_up(entry)

    def names(self) -> list[str]:
        """Return the names the table has been published under, across all catalogs."""
        return self._after(_NAMED)

    def update_names(self) -> None:
        """Sync entries after interrupted writes or writes via another catalog. Current ones skip partition listing."""
        for entry in self._catalog_tables():
            if entry.stamp() != self._stamp():
                self._catch_up(entry)

    def partition_of(self, time_ms: float) -> str:
        timestamp = datetime(1970, 1, 1) + timedelta(
            milliseconds=min(max(time_ms, 0), _MAX_DAY_MS)
        )
        return timestamp.strftime(self._layout)

    def partitions(self) -> list[str]:
        return list(self._current())

    def is_new(self) -> bool:
        """Return True if no rows have ever been written."""
        return not self._days()

    def scan(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Read all partitions, or those containing the given timestamps, including ``day`` for partition pruning.

        Files are listed eagerly, so the result is a snapshot that survives later writes for at least the grace period.
        """
        return self._scan(self._current(self._holding(hours)).values())

    def read(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Like ``scan``, but return only the declared columns."""
        return self.scan(hours).drop("day")

    def between(self, first_ms: float, last_ms: float) -> DataFrame:
        """Read the partitions that overlap a time range, without listing days outside it."""
        first = self.partition_of(first_ms)
        last = self.partition_of(last_ms)
        current = self._current(
            [day for day in self._days() if first[: len(day)] <= day <= last]
        )
        return self._scan(
            [folder for name, folder in current.items() if first <= name <= last]
        ).drop("day")

    def append(self, df: DataFrame, hours: Collection[int] | None = None) -> None:
        """Append rows. An interruption can leave a partial write, so callers must exclude rows already stored.

        Passing all the ``hours`` that the rows fall in avoids an extra scan of the input.
        """
        if hours is None and len(self._days()) > _SMALL_DAY_COUNT:
            df, hours = self._with_hours(df)
        partitions = self._holding(hours)
        versions = {
            name: _parse_version(folder)
            for name, folder in self._current(partitions).items()
        }
        version = F.lit(_FIRST_VERSION)
        if version_map := ",".join(
            f"{name}:{ver}" for name, ver in versions.items() if ver != _FIRST_VERSION
        ):
            partition_path = F.concat_ws(
                "/", *(F.concat(F.lit(f"{column}="), column) for column in self._levels)
            )
            version = F.coalesce(
                F.str_to_map(F.lit(version_map))[partition_path], version
            )
        with self._keeping_names_current(partitions):
            self._add_files(self._gathered(df), version)
        self._remove_expired()

    def overwrite(self, df: DataFrame, hours: Iterable[int] | None = None) -> None:
        """Atomically overwrite the whole table, or only the partitions containing the given timestamps."""
        self._replace(self._gathered(df), self._holding(hours))

    def data_files(self) -> set[str]:
        """Return the data files currently visible to readers, relative to the table directory."""
        current = set(self._current().values())
        return {
            file
            for file in self._find("version=*/*.parquet")
            if posixpath.dirname(file) in current
        }

    def read_added(self, previous_files: set[str]) -> DataFrame:
        """Read only the files added since a previous call to ``data_files``."""
        return self._scan(sorted(self.data_files() - previous_files)).drop("day")

    def file_counts(self) -> Counter[str]:
        """Return the number of data files in each partition."""
        partition_by_folder = {
            folder: partition for partition, folder in self._current().items()
        }
        folders = map(posixpath.dirname, self._find("version=*/*.parquet"))
        return Counter(
            partition_by_folder[folder]
            for folder in folders
            if folder in partition_by_folder
        )

    def row_counts(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return ``n_rows`` per partition, for all partitions or the given ones. Only Parquet footers are read.

        As with ``scan``, files are listed eagerly.
        """
        partition_schema = ", ".join(map(" ".join, self._levels.items()))
        folders = [
            f"{self.path}/{folder}" for folder in self._current(partitions).values()
        ]
        if not folders:
            return create_small_dataframe(
                self.spark, [], f"{partition_schema}, n_rows bigint"
            ).limit(0)
        reader = footer_count_session(self.spark).read.schema(
            f"{self.schema}, {partition_schema}, version string"
        )
        # Spark only pushes the count down to the footers when grouping by all partition columns.
        by_version = (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .groupBy(*self._levels, "version")
        )
        return by_version.agg(F.count("*").alias("n_rows")).drop("version")

    def superseded(self) -> list[str]:
        """Return version directories that new readers do not need. They are safe to delete while the table is idle."""
        unused = set(self._find("version=*")) - set(self._current().values())
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _holding(self, hours: Iterable[int] | None) -> set[str] | None:
        return None if hours is None else set(map(self.partition_of, hours))

    def _with_hours(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return a snapshot of the DataFrame and its distinct partition hours."""
        df, (hours,) = snapshot_with_metrics(df, F.collect_set(F.expr(self._hour)))
        return df, hours or []

    def _after(self, prefix: str) -> list[str]:
        """List the names in the table directory that start with the prefix, with the prefix removed."""
        return [
            name[len(prefix) :]
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def _catalog_tables(self) -> list[CatalogTable]:
        entries = (
            CatalogTable(self.spark, name, files.qualify_path(self.spark, self.path))
            for name in self.names()
        )
        return [entry for entry in entries if entry.exists()]

    def _stamp(self) -> str:
        path = f"{self.path}/{_STAMP}"
        return (
            files.read_bytes(self.spark, path, 0, _TIMESTAMP_BYTES).hex()
            if files.exists(self.spark, path)
            else "none"
        )

    def _renew_stamp(self) -> None:
        if self.names():
            files.write_bytes(
                self.spark,
                f"{self.path}/{_STAMP}",
                secrets.token_bytes(_TIMESTAMP_BYTES),
            )

    def _catch_up(self, entry: CatalogTable) -> None:
        # Read the stamp before listing partitions, so a write that finishes in between leaves the entry marked stale.
        stamp = self._stamp()
        entry.update(entry.partitions(), self._current(), stamp)

    def _days(self) -> list[str]:
        prefix = f"{next(iter(self._levels))}="
        return [prefix + day for day in self._after(prefix)]

    def _find(
        self, pattern: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Find paths matching the pattern in all partitions, or the given partitions or days, with one glob per day."""
        by_day = defaultdict(list)
        for name in self._days() if partitions is None else partitions:
            day, _, hour = name.partition("/")
            by_day[day].append(hour or "hour=*")
        prefixes = (
            f"{day}/{_combine_globs(hours)}" if "hour" in self._levels else day
            for day, hours in by_day.items()
        )
        return files.glob(
            self.spark, self.path, *(f"{prefix}/{pattern}" for prefix in prefixes)
        )

    def _current(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map each partition to its latest committed version directory, in chronological order."""
        folders = self._find("version=*", partitions)
        # Markers are created before their directories, so listing markers last catches every uncommitted version.
        pending = self._after(_PENDING) if folders else ()
        return {
            posixpath.dirname(folder): folder
            for folder in folders
            if _parse_version(folder) not in pending
        }

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, day date"
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(f"{schema}, version string").option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "hour", "state", "version"
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to the table schema, so writers cannot produce files that break readers."""
        if df.dtypes == list(self._types.items()):
            return df
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        hour = f"lpad(string({self._hour} div {HOUR_MS} % 24), 2, '0')"
        exprs = {"day": self._day, "hour": hour, "state": "'current'"}
        return self._declared(df).selectExpr(
            "*", *(f"{exprs[column]} AS {column}" for column in self._levels)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance on them. Each partition goes to few tasks; large ones are split."""
        return self._placed(df).hint("rebalance", *self._levels)

    def _add_files(self, df: DataFrame, version: Column) -> None:
        partition_columns = [*self._levels, "version"]
        sorted_df = df.withColumn("version", version).sortWithinPartitions(
            *partition_columns, *self._order
        )
        files.add_parquet(
            self.spark, self.path, sorted_df.write.partitionBy(*partition_columns)
        )

    def _replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        pre_commit: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or all of them. ``df`` must include the partition columns.

        If any partitions receive rows, ``pre_commit`` is called with their names before they become visible to readers.
        """
        with self._keeping_names_current(partitions):
            old = self._current(partitions)
            version = _generate_next_version(old.values())
            pending_marker = f"{self.path}/{_PENDING}{version}"
            files.write_bytes(self.spark, pending_marker, b"")
            self._add_files(df, F.lit(version))
            written = list(
                map(posixpath.dirname, self._find(f"version={version}", partitions))
            )
            empty_folders = [
                f"{self.path}/{name}/version={version}" for name in old.keys() - written
            ]
            files.map_io_concurrently(
                lambda folder: files.make_folder(self.spark, folder), empty_folders
            )
            if pre_commit and written:
                pre_commit(written)
            files.remove_own(self.spark, pending_marker)
        _superseded_at[self.path] |= {
            f"{self.path}/{folder}": time.monotonic() + self.grace_s
            for folder in old.values()
        }
        self._remove_expired()

    @contextmanager
    def _keeping_names_current(
        self, partitions: Collection[str] | None
    ) -> Iterator[None]:
        """Update catalog entries after a write to the given partitions, fully syncing any that were already stale."""
        is_current = {
            entry: entry.stamp() == self._stamp() for entry in self._catalog_tables()
        }
        previous_versions = (
            self._current(partitions) if any(is_current.values()) else {}
        )
        self._renew_stamp()
        yield
        self._renew_stamp()
        for entry, was_current in is_current.items():
            if was_current:
                entry.update(
                    previous_versions, self._current(partitions), self._stamp()
                )
            else:
                self._catch_up(entry)

    def _remove_expired(self) -> None:
        """Delete superseded versions whose grace period has expired, unless they contain files from another run."""
        deadlines = _superseded_at[self.path]
        now = time.monotonic()

        def expire(folder: str) -> None:
            if files.is_written_by_current_run(self.spark, folder):
                files.remove_own(self.spark, folder)
            del deadlines[folder]

        files.map_io_concurrently(
            expire,
            [folder for folder, deadline in deadlines.items() if deadline <= now],
        )


def _parse_version(folder: str) -> str:
    return folder.rpartition("=")[2]


def _generate_next_version(folders: Iterable[str]) -> str:
    """Return a version that sorts after the given ones despite clock skew, and that no interrupted write has used."""
    latest_us = max(
        (int(_parse_version(folder).partition("-")[0]) for folder in folders), default=0
    )
    return f"{max(time.time_ns() // 1000, latest_us + 1):016}-{files.RUN_ID}"


def _combine_globs(patterns: Sequence[str]) -> str:
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
