"""Skew-resistant window computations over long ordered series.

A window partitioned by symbol sends all of a busy symbol's history to one task. These operators split
each series into fixed-width blocks and run the window per block. The history a block needs is added
as a few overlap or seed rows, and only those rows pass through a per-series window. Because a series
has one row per position, the block width bounds the size of each window partition.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS, time_bucket
from tickloom.runtime import snapshot_with_metrics

BLOCK = "_block"
MINUTE_KEY = ["symbol", "bucket_ms"]
TICK_BLOCK_MS = 10 * MINUTE_MS
IDS_PER_BLOCK = 2**18
# One week of minutes.
MAX_UNBLOCKED_ROWS = 10_080


@dataclass(frozen=True)
class SeriesSpec:
    """Partitioning and ordering of a series table: key columns, integer position column and block width.

    ``tiebreak`` orders the few rows that share a position. Set ``block_width`` to None only for series that
    are known to be short.
    """

    keys: tuple[str, ...] = ("symbol",)
    position: str = "bucket_ms"
    block_width: int | None = DAY_MS
    tiebreak: str | None = None

    @property
    def order(self) -> list[str]:
        return [self.position, self.tiebreak] if self.tiebreak else [self.position]

    def with_block(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            BLOCK, time_bucket(F.col(self.position), self.block_width)
        )

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def across_blocks(self) -> WindowSpec:
        """Return the window for tables with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap and seed rows carried over from earlier blocks."""
        # Without the coalesce, Spark would infer a null filter for one use of the input and compute the input twice.
        return rows.filter(
            F.coalesce(F.col(self.position) >= F.col(BLOCK), F.lit(True))
        ).drop(BLOCK)


MINUTE_SERIES = SeriesSpec()


def minute_series(n_rows: int, span_ms: int) -> SeriesSpec:
    """Choose the spec for a minute table of known size. If every series is short, blocks would only add shuffles."""
    return (
        SeriesSpec(block_width=None)
        if min(n_rows, span_ms // MINUTE_MS + 1) <= MAX_UNBLOCKED_ROWS
        else MINUTE_SERIES
    )


def snapshot_minute_series(rows: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Snapshot a minute table and return it with its series spec."""
    rows, (n_rows, span_ms) = snapshot_with_metrics(
        rows, F.count("*"), F.max("bucket_ms") - F.min("bucket_ms")
    )
    return rows, minute_series(n_rows, span_ms or 0)


def with_lookback(
    rows: DataFrame,
    lookback: int,
    build_cols: Callable[[WindowSpec], dict[str, Column]],
    series: SeriesSpec = MINUTE_SERIES,
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows, across gaps of any length.

    ``build_cols`` takes the ordered window and returns the new columns. The result is equivalent to using
    one window per series.
    """
    if series.block_width is None:
        return rows.withColumns(build_cols(series.whole()))
    blocks = series.with_block(rows)
    reverse_rank = F.row_number().over(
        Window.partitionBy(*series.keys, BLOCK).orderBy(*map(F.desc, series.order))
    )
    tail_rows = (
        blocks.withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") <= lookback)
        .drop("_from_end")
    )
    # A block needs an earlier row if and only if one of its own tail rows is among the next `lookback` tail rows.
    following = series.whole().rowsBetween(1, lookback)
    overlap_rows = (
        tail_rows.withColumn("_borrowers", F.collect_set(BLOCK).over(following))
        .withColumn(BLOCK, F.explode(F.array_remove("_borrowers", F.col(BLOCK))))
        .drop("_borrowers")
    )
    return series.own_rows(
        blocks.unionByName(overlap_rows).withColumns(build_cols(series.within_block()))
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Replace each null with the last non-null value in its series, regardless of age."""
    order_sql = ", ".join(series.order)
    return _running_aggregate(
        rows,
        columns,
        series,
        per_block=lambda name: F.expr(
            f"max_by({name}, ({order_sql})) FILTER (WHERE {name} IS NOT NULL)"
        ),
        running=lambda name: F.last(name, ignorenulls=True),
    )


def running_sum(
    rows: DataFrame, columns: Sequence[str], series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Replace each value with the cumulative sum of its series, including the current row."""
    return _running_aggregate(rows, columns, series, per_block=F.sum, running=F.sum)


def running_max(
    rows: DataFrame, columns: Sequence[str], series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Replace each value with the cumulative maximum of its series, including the current row."""
    return _running_aggregate(rows, columns, series, per_block=F.max, running=F.max)


def running_min(
    rows: DataFrame, columns: Sequence[str], series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Replace each value with the cumulative minimum of its series, including the current row."""
    return _running_aggregate(rows, columns, series, per_block=F.min, running=F.min)


def _running_aggregate(
    rows: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec,
    per_block: Callable[[str], Column],
    running: Callable[[str], Column],
) -> DataFrame:
    """Compute a cumulative aggregate, seeding each block with one row that summarizes all earlier blocks."""

    def build_running_cols(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return {name: running(name).over(frame) for name in columns}

    if series.block_width is None:
        return rows.withColumns(build_running_cols(series.whole()))
    blocks = series.with_block(rows)
    # Seed rows keep every column, so both uses of the input reuse the same shuffle instead of computing it twice.
    other_cols = [name for name in rows.columns if name not in (*series.keys, *columns)]
    summaries = blocks.groupBy(*series.keys, BLOCK).agg(
        *(per_block(name).alias(name) for name in columns),
        *(F.first(name).alias(name) for name in other_cols),
    )
    seed_window = series.across_blocks()
    seeds = summaries.withColumns(
        {**build_running_cols(seed_window), BLOCK: F.lead(BLOCK).over(seed_window)}
    ).filter(F.col(BLOCK).isNotNull())
    return series.own_rows(
        blocks.unionByName(seeds).withColumns(build_running_cols(series.within_block()))
    )


def with_decayed_carry(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``carry``, the state at each block's start, where a block updates state ``s`` to ``decay * s + gain``.

    The input has one row per series and block, and each series starts from 0. A single ordered scan runs in time
    linear in the number of blocks, which no window frame can achieve for this recurrence.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key, state = None, 0.0
        for batch in batches:
            carries = []
            for decay, gain, *key in zip(
                *batch.select(["decay", "gain", *keys]).to_pydict().values()
            ):
                carries.append(state if key == prev_key else 0.0)
                prev_key, state = key, decay * carries[-1] + gain
            yield batch.append_column("carry", pa.array(carries, pa.float64()))

    sorted_blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, BLOCK)
    return sorted_blocks.mapInArrow(
        scan_partition, blocks.withColumn("carry", F.lit(None).cast("double")).schema
    )


def explode_minutes(
    rows: DataFrame, first_ms: Column, last_ms: Column, output_col: str
) -> DataFrame:
    """Explode each row into one per minute from ``first_ms`` to ``last_ms``, repartitioning long spans by day."""
    day_start = F.col("_day_start")
    minutes = F.sequence(
        day_start, F.least(day_start + (DAY_MS - MINUTE_MS), last_ms), F.lit(MINUTE_MS)
    )
    # Without an explicit partition count, AQE would coalesce the small pre-explode input into a single partition.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn(
            "_day_start", F.explode(F.sequence(first_ms, last_ms, F.lit(DAY_MS)))
        )
        .repartition(n_partitions, "symbol", day_start)
        .withColumn(output_col, F.explode(minutes))
        .drop("_day_start")
    )
