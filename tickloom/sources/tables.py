"""Keyed tables on plain Parquet.

Tables are partitioned by UTC day and hour, and files are sorted by symbol and time. This layout replaces an index:
lookups by symbol and time range use partition and row-group pruning. Key uniqueness is enforced on write.
"""

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds import Feed
from tickloom.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    receive_ms,
    time_bucket,
)
from tickloom.operators import keyed
from tickloom.operators.series import MINUTE_KEY, SeriesSpec, minute_series
from tickloom.runtime import broadcast_if_small, snapshot_with_metrics, union_all
from tickloom.sources.files import write_json_version, read_latest_json, get_total_bytes
from tickloom.sources.partitions import (
    DAILY,
    GRACE_PERIOD_S,
    HOURLY,
    UNDIVIDED,
    ParquetTable,
    partition_hour_sql,
)

# Up to this table size, scanning all keys is cheaper than using an index to skip data.
MAX_UNINDEXED_BYTES = 256 * 1024**2
# An hour needs compaction if it has more than one file plus one per MIN_FILE_ROWS rows. Compaction targets FILE_ROWS.
MIN_FILE_ROWS, FILE_ROWS = 250_000, 4_000_000
# Key sets up to this size do not justify a separate shuffle.
_SMALL_KEY_COUNT = 10_000
_IDS_PER_CELL = 2**16
_SYMBOL_HASH_BUCKETS = 2**16
_MAX_RANGES = 3
_RECEIVED_MS = f"recv_unix * {SECOND_MS}"


@dataclass(frozen=True)
class MinuteSet:
    """An immutable set of (symbol, minute) keys, with time bounds for partition and file pruning.

    ``members`` has at most ``size`` rows and may contain duplicates.
    """

    members: DataFrame
    size: int
    hours: list[int]
    first_ms: int
    last_ms: int

    @classmethod
    def of(cls, *tables: DataFrame) -> "MinuteSet":
        """Return the distinct (symbol, minute) keys across the given tables."""
        return cls.behind(
            union_all(table.select(*MINUTE_KEY) for table in tables).distinct()
        )[1]

    @classmethod
    def behind(cls, df: DataFrame, *aggregates: Column) -> tuple:
        """Return a snapshot of the DataFrame, its ``MinuteSet`` and any extra aggregate values, in a single pass."""
        minute = F.col("bucket_ms")
        hours = F.collect_set(
            F.when(minute.isNotNull(), F.expr(partition_hour_sql("bucket_ms")))
        )
        metrics = F.count(minute), hours, F.min(minute), F.max(minute), *aggregates
        df, (size, hours, first_ms, last_ms, *values) = snapshot_with_metrics(
            df, *metrics
        )
        members = df.select(*MINUTE_KEY).filter(minute.isNotNull())
        members = members.coalesce(1) if size <= _SMALL_KEY_COUNT else members
        return (
            df,
            cls(members, size, sorted(hours), first_ms or 0, last_ms or 0),
            *values,
        )

    @property
    def keys(self) -> DataFrame:
        return self.members.distinct()

    @property
    def series(self) -> SeriesSpec:
        """The series spec for a minute table with these keys."""
        return minute_series(self.size, self.last_ms - self.first_ms)

    def without_repeats(self) -> "MinuteSet":
        """Deduplicate a large set so it stays cheap to broadcast when there are many ticks per minute."""
        return self if self.size <= _SMALL_KEY_COUNT else MinuteSet.of(self.members)

    def __or__(self, other: "MinuteSet") -> "MinuteSet":
        if not (self.size and other.size):
            return self if self.size else other
        bounds = min(self.first_ms, other.first_ms), max(self.last_ms, other.last_ms)
        hours = sorted({*self.hours, *other.hours})
        return MinuteSet(
            self.members.union(other.members), self.size + other.size, hours, *bounds
        )

    def narrowed(self, df: DataFrame, first_hour: int = 0) -> "MinuteSet":
        """Narrow the set to the keys of ``df``, which must belong to this set and not precede ``first_hour``."""
        hours = [hour for hour in self.hours if hour >= first_hour]
        return replace(self, members=df.select(*MINUTE_KEY), hours=hours)

    def stretches(self) -> list["MinuteSet"]:
        """Split the set at its largest gaps of over a day, so a few late rows do not pull in all the time since."""
        gaps = sorted(
            (later - earlier, earlier, later) for earlier, later in pairwise(self.hours)
        )
        splits = sorted(gap[1:] for gap in gaps[1 - _MAX_RANGES :] if gap[0] > DAY_MS)
        range_starts = [self.first_ms, *(later for _, later in splits)]
        range_ends = [*(earlier + HOUR_MS - 1 for earlier, _ in splits), self.last_ms]
        hour_slices = pairwise(
            [0, *map(self.hours.index, range_starts[1:]), len(self.hours)]
        )
        return [
            MinuteSet(
                self.members.filter(F.col("bucket_ms").between(*span)),
                self.size,
                self.hours[start:end],
                *span,
            )
            for span, (start, end) in zip(zip(range_starts, range_ends), hour_slices)
        ]

    def shifted(self, minutes: int) -> DataFrame:
        return self.members.withColumn(
            "bucket_ms", F.col("bucket_ms") + minutes * MINUTE_MS
        )

    def select(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(self.members, self.size), MINUTE_KEY, "left_semi"
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(self.members, self.size), MINUTE_KEY, "left_anti"
        )


def _symbol_hash_bucket() -> Column:
    """Hash the symbol into a fixed number of buckets to keep per-symbol metadata small."""
    return F.pmod(F.hash("symbol"), F.lit(_SYMBOL_HASH_BUCKETS)).cast("string")


class MinuteTable(ParquetTable):
    """A table with one row per symbol and minute. The last write wins, and only affected hours are rewritten.

    ``_first_seen`` stores a lower bound on each symbol's earliest partition, which limits the lookback in ``around``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_schema: str,
        required: Sequence[str] = (),
        layout: str = HOURLY,
        grace_s: float = GRACE_PERIOD_S,
    ):
        schema = f"symbol string, bucket_ms bigint, {value_schema}"
        super().__init__(spark, path, schema, "bucket_ms", MINUTE_KEY, layout, grace_s)
        self._required = required
        self._first_seen = f"{path}/_first_seen"

    def upsert(self, df: DataFrame, grouped: bool = False) -> None:
        """Upsert rows by key, leaving other stored rows unchanged.

        Duplicate keys or missing required values fail the write. Set ``grouped`` to skip this validation for rows that
        were just aggregated by minute.
        """
        df = self._declared(df)
        df = df if grouped else keyed.enforce_key(df, MINUTE_KEY, self._required)
        if self.is_new():
            self.overwrite(df)
        else:
            df, minutes = MinuteSet.behind(df)
            self.overwrite(
                keyed.upsert(self.read(minutes.hours), df, MINUTE_KEY), minutes.hours
            )

    def replace(self, minutes: MinuteSet, df: DataFrame) -> None:
        """Replace all stored rows for ``minutes`` with ``df``, whose keys must be unique and belong to that set."""
        if minutes.hours:
            self.overwrite(
                minutes.exclude(self.read(minutes.hours)).unionByName(
                    self._declared(df)
                ),
                minutes.hours,
            )

    def revise(self, minutes: MinuteSet, df: DataFrame) -> None:
        """Like ``replace``, but for late-arriving data, skip rewriting hours that are unchanged."""
        self.replace(
            *(self.changes(minutes, df) if self.is_late(minutes) else (minutes, df))
        )

    def is_late(self, minutes: MinuteSet) -> bool:
        """Return True if the table has partitions beyond the hour that follows the earliest given minute."""
        return bool(minutes.size) and self._reaches_beyond(minutes.first_ms + HOUR_MS)

    def changes(self, minutes: MinuteSet, df: DataFrame) -> tuple[MinuteSet, DataFrame]:
        """Diff against the stored rows and return ``replace`` arguments for only the changed minutes."""
        values = F.struct(*self.columns[len(MINUTE_KEY) :])
        new_df = self._declared(df).select(*MINUTE_KEY, values.alias("new"))
        joined_df = new_df.join(
            self.at(minutes).select(*MINUTE_KEY, values.alias("old")),
            MINUTE_KEY,
            "full",
        )
        diff_df, changed_minutes = MinuteSet.behind(
            joined_df.filter("new IS DISTINCT FROM old").drop("old")
        )
        return changed_minutes, diff_df.filter("new IS NOT NULL").select(
            *MINUTE_KEY, "new.*"
        )

    def overwrite(self, df: DataFrame, hours: Iterable[int] | None = None) -> None:
        observation = Observation()
        symbol_buckets = F.collect_set(_symbol_hash_bucket()).alias("slots")

        def update_first_seen(written_partitions: list[str]) -> None:
            stored = read_latest_json(self.spark, self._first_seen)
            first = min(written_partitions)
            first_seen = stored | {
                bucket: min(stored.get(bucket, first), first)
                for bucket in observation.get["slots"]
            }
            if first_seen != stored:
                write_json_version(self.spark, self._first_seen, first_seen)

        self._replace(
            self._gathered(df).observe(observation, symbol_buckets),
            self._holding(hours),
            update_first_seen,
        )

    def at(self, minutes: MinuteSet) -> DataFrame:
        """Read the rows for the given (symbol, minute) keys."""
        in_range = F.col("bucket_ms").between(minutes.first_ms, minutes.last_ms)
        return minutes.select(self.read(minutes.hours).filter(in_range))

    def around(
        self,
        minutes: MinuteSet,
        before: int,
        after: int | None = None,
        condition: Column | None = None,
    ) -> tuple[DataFrame, MinuteSet]:
        """Return each symbol's rows from its first to its last given minute, plus context rows, and their keys.

        The context is ``before`` preceding rows, flagged ``settled``, and ``after`` following rows (all if None). On a
        side with a row limit, ``distance`` ranks rows outward from the range. Only rows matching ``condition`` count.
        The search starts one hour to each side and expands only while a symbol lacks context that may lie further out.
        """
        minute, side = F.col("bucket_ms"), F.col("side")
        spans = minutes.members.groupBy("symbol").agg(
            F.min(minute).alias("start_ms"), F.max(minute).alias("end_ms")
        )
        limits = {-1: before} if after is None else {-1: before, 1: after}
        side_expr = (
            F.when(minute < F.col("start_ms"), -1)
            .when(minute > F.col("end_ms"), 1)
            .otherwise(0)
        )
        # A sentinel row with a null minute sorts last on each side. If it ranks within the limit, that side lacks rows.
        sentinels = spans.select("symbol", F.explode(F.lit(list(limits))).alias("side"))
        distance = F.row_number().over(
            Window.partitionBy("symbol", side).orderBy(F.asc_nulls_last(side * minute))
        )
        missing = [
            F.collect_set(
                F.when(minute.isNull() & (side == sign), _symbol_hash_bucket())
            )
            for sign in (-1, 1)
        ]
        first_seen = read_latest_json(self.spark, self._first_seen)
        margin_ms = HOUR_MS
        while True:
            low, high = minutes.first_ms - margin_ms, (
                math.inf if after is None else minutes.last_ms + margin_ms
            )
            df = self.between(low, high) if minutes.size else self.read([])
            df = df if condition is None else df.filter(condition)
            df = df.join(broadcast_if_small(spans, minutes.size), "symbol")
            df = df.select(*self.columns, side_expr.alias("side"))
            ranked_df = union_all(
                [df.filter(side.isin(*limits)), sentinels]
            ).withColumn("distance", distance)
            context_df = ranked_df.filter(F.col("distance") <= max(limits.values()))
            context_df = context_df.filter(
                F.col("distance") <= F.when(side < 0, before).otherwise(after)
            )
            df, keys, missing_before, missing_after = MinuteSet.behind(
                union_all([context_df, df.filter(~side.isin(*limits))]), *missing
            )
            has_earlier = any(
                first_seen[b] < self.partition_of(low)
                for b in missing_before
                if b in first_seen
            )
            if not (has_earlier or missing_after and self._reaches_beyond(high)):
                return (
                    df.filter(minute.isNotNull())
                    .withColumn("settled", side < 0)
                    .drop("side"),
                    keys,
                )
            margin_ms *= 24

    def _reaches_beyond(self, time_ms: float) -> bool:
        last_day = self._days()[-1:]
        return any(
            name > self.partition_of(time_ms)
            for name in [*last_day, *self._current(last_day)]
        )


class FeedTable(ParquetTable):
    """A feed's messages, deduplicated on the feed's key. The first write wins, and stored rows are immutable.

    A redelivered message has a new timestamp, so the original may be in any partition. To avoid a full scan,
    large tables index each symbol's id range per hour in ``_id_ranges``. A day's ranges are built lazily and
    extended before every append, so lookups can give false positives but never false negatives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        grace_s: float = GRACE_PERIOD_S,
    ):
        sort_columns = ["symbol", "recv_unix", *feed.key[1:]]
        super().__init__(
            spark, path, feed.schema, _RECEIVED_MS, sort_columns, grace_s=grace_s
        )
        self.feed = feed

    @cached_property
    def id_ranges(self) -> MinuteTable:
        return MinuteTable(
            self.spark,
            f"{self.path}/_id_ranges",
            "low bigint, high bigint",
            layout=DAILY,
            grace_s=0,
        )

    def insert_ignore(self, batch: DataFrame) -> None:
        """Insert the earliest record for each key not yet stored. Retrying completes an interrupted insert."""
        self.append(keyed.insert_ignore(self.near(batch), batch, self.feed))

    def append(self, df: DataFrame, hours: Collection[int] | None = None) -> None:
        if indexed_days := [
            name.removeprefix("day=") for name in self.id_ranges.partitions()
        ]:
            df, hours = self._with_hours(df)
            new_ranges = self._hourly_ids(
                self._placed(df).filter(F.col("day").cast("string").isin(indexed_days))
            )
            keys = MinuteSet.of(new_ranges)
            self.id_ranges.replace(
                keys,
                _merge_ranges_by_minute(
                    new_ranges.unionByName(self.id_ranges.at(keys))
                ),
            )
        super().append(df, hours)

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that share a key with the batch, pruning large tables by id range."""
        days = self._days()
        cumulative_bytes = accumulate(
            get_total_bytes(self.spark, f"{self.path}/{day}") for day in days
        )
        if all(size <= MAX_UNINDEXED_BYTES for size in cumulative_bytes):
            return self.read()
        if unindexed := self._current(set(days) - set(self.id_ranges.partitions())):
            self.id_ranges.upsert(
                _merge_ranges_by_minute(
                    self._hourly_ids(self._scan(unindexed.values()))
                ),
                grouped=True,
            )
        id_column = F.col(self.feed.id_column)
        id_bins = batch.groupBy(
            F.col("symbol").alias("owner"), time_bucket(id_column, _IDS_PER_CELL)
        ).agg(
            F.min(id_column).alias("first"),
            F.max(id_column).alias("last"),
            F.collect_set(id_column).alias("ids"),
        )
        id_bins, (n_ids,) = snapshot_with_metrics(id_bins, F.sum(F.size("ids")))
        join_expr = "symbol = owner AND low <= last AND high >= first AND exists(ids, id -> id >= low AND id <= high)"
        hours = self.id_ranges.read().join(
            broadcast_if_small(id_bins, n_ids or 0), F.expr(join_expr), "left_semi"
        )
        return self.at(MinuteSet.behind(hours)[1], HOUR_MS)

    def at(self, buckets: MinuteSet, width_ms: int = MINUTE_MS) -> DataFrame:
        """Read the rows received in the given (symbol, minute) buckets, or in wider buckets with the same start."""
        recv_time = F.col("recv_unix")
        # These bounds allow Parquet predicate pushdown. The one-second margin covers timestamp rounding.
        in_range = recv_time.between(
            buckets.first_ms / SECOND_MS - 1,
            (buckets.last_ms + width_ms) / SECOND_MS + 1,
        )
        candidates = self.read(buckets.hours).filter(in_range)
        matched_df = buckets.select(
            candidates.withColumn(
                "bucket_ms", time_bucket(receive_ms(recv_time), width_ms)
            )
        )
        return self._declared(matched_df)

    def compact(self, cutoff_day: str) -> None:
        """Compact small files in every hour before ``cutoff_day`` (e.g. ``2024-01-31``), unless already compact."""
        self.update_names()
        n_files = {
            name: n
            for name, n in self.file_counts().items()
            if n > 1 and name < f"day={cutoff_day}"
        }
        if not n_files:
            return
        hour_ms = f"unix_date(day) * {DAY_MS}L + bigint(hour) * {HOUR_MS}"
        row_counts = dict(
            self.row_counts(n_files).selectExpr(hour_ms, "n_rows").collect()
        )
        hours = [
            hour
            for hour, n in row_counts.items()
            if n_files[self.partition_of(hour)] > 1 + n // MIN_FILE_ROWS
        ]
        if hours:
            file_number = self._file_number({hour: row_counts[hour] for hour in hours})
            df = self._placed(self.read(hours)).repartition(
                F.expr(self._hour), file_number
            )
            self._replace(df, self._holding(hours))

    def _file_number(self, sizes: Mapping[int, int]) -> Column:
        """Assign each row to an output file in its hour, given row counts by hour. Only large hours need a lookup."""
        files_per_hour = {
            hour: math.ceil(n / FILE_ROWS) for hour, n in sizes.items() if n > FILE_ROWS
        }
        n_files = F.from_json(
            F.lit(json.dumps(files_per_hour)), "map<string, bigint>"
        ).cast("map<bigint, bigint>")
        return F.pmod(
            F.xxhash64(*self.feed.key),
            F.coalesce(n_files[F.expr(self._hour)], F.lit(1)),
        )

    def _hourly_ids(self, df: DataFrame) -> DataFrame:
        hour = time_bucket(receive_ms(F.col("recv_unix")), HOUR_MS)
        id_column = F.col(self.feed.id_column)
        return df.select(
            "symbol",
            hour.alias("bucket_ms"),
            id_column.alias("low"),
            id_column.alias("high"),
        )


def _merge_ranges_by_minute(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*MINUTE_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


class RejectTable(ParquetTable):
    """Rows from any feed that violated a constraint, stored as JSON with the rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "feed string, reason string, recv_unix double, record string"
        super().__init__(
            spark, path, schema, _RECEIVED_MS, ["feed", "recv_unix", "record"], DAILY
        )

    def add(self, df: DataFrame) -> None:
        """Deduplicate the rows and append those that are not already stored."""
        df, hours = self._declared(df).distinct(), None
        if not self.is_new():
            df, hours = self._with_hours(df)
            df = df.join(self.read(hours), ["feed", "record"], "left_anti")
        self.append(df, hours)


class SymbolTable(ParquetTable):
    """A table with one row per symbol."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_schema: str,
        grace_s: float = GRACE_PERIOD_S,
    ):
        super().__init__(
            spark,
            path,
            f"symbol string, {value_schema}",
            "0",
            ["symbol"],
            UNDIVIDED,
            grace_s,
        )

    def replace(self, symbols: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows for ``symbols`` with ``df``, which must contain only those symbols."""
        retained_df = self.read().join(
            symbols.select("symbol").distinct(), "symbol", "left_anti"
        )
        self.overwrite(retained_df.unionByName(self._declared(df)))
