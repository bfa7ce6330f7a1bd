"""Approximate statistics from mergeable sketches, whose size does not grow with the group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import SIDES, Feed
from tickloom.functions.clock import DAY_MS, HOUR_MS, time_bucket
from tickloom.functions.values import finite_sql, safe_div
from tickloom.operators.medians import stack_columns
from tickloom.operators.minutes import sum_where
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import broadcast_if_small, snapshot, union_all

# Each approximate quantile is an observed value with a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2**13 HyperLogLog registers give a standard error of about 1.2%.
HLL_BITS = 13


def quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Build one named approximate quantile aggregate per probability, all from a single sketch."""
    sketch = F.percentile_approx(value, list(probabilities.values()), QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def metric_quantiles(tables: Sequence[DataFrame]) -> DataFrame:
    """Compute the exact non-null count and approximate p01, p50 and p99 per column, omitting all-null columns."""
    values = union_all(stack_columns(table, table.columns) for table in tables).filter(
        F.col("value").isNotNull()
    )
    return values.groupBy(F.col("name").alias("metric")).agg(
        F.count("*").alias("n"),
        *quantiles(F.col("value"), {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
    )


def feed_latency(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize exchange-to-collector latency per feed and hour, and count rows it shifts to another minute."""
    timestamps = union_all(
        df.select(F.lit(feed.name).alias("feed"), "event_time", "recv_unix")
        for feed, df in staged.items()
    )
    received_ms = F.col("ts_ms")
    event_ms = F.col("event_time")
    return (
        with_receive_time(timestamps.filter(event_ms > 0))
        .groupBy("feed", time_bucket(received_ms, HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(time_bucket(received_ms) != time_bucket(event_ms)).alias(
                "n_other_minute"
            ),
            F.min(received_ms - event_ms).alias("min_ms"),
            F.max(received_ms - event_ms).alias("max_ms"),
            *quantiles(
                received_ms - event_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def distinct_levels(levels: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct price level count per hour, per day and overall from hourly HLL sketches."""
    is_valid = (
        F.col("symbol").isNotNull()
        & (F.expr(finite_sql("price")) > 0)
        & F.col("side").isin(*SIDES)
    )
    hourly_sketches = (
        with_receive_time(levels.filter(is_valid))
        .groupBy("symbol", time_bucket(F.col("ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("side", "price"), HLL_BITS).alias("sketch"),
        )
    )
    starts = {
        "hour": F.col("hour_ms"),
        "day": time_bucket(F.col("hour_ms"), DAY_MS),
        "all": F.lit(0).cast("bigint"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_ms"))
        for grain, start in starts.items()
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_ms")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_levels"),
        )
    )


def large_trades(trades: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Compute each symbol's approximate size threshold for large trades, with their exact count and volume share."""
    quantity = F.col("quantity")
    sizes = snapshot(trades.select("symbol", quantity))
    # Sketches depend on input order, so snapshot the thresholds to keep a retried task from recomputing them.
    thresholds = snapshot(
        sizes.groupBy("symbol").agg(*quantiles(quantity, {"threshold_qty": quantile}))
    )
    is_large = quantity >= F.col("threshold_qty")
    return (
        sizes.join(broadcast_if_small(thresholds, thresholds.count()), "symbol")
        .groupBy("symbol", "threshold_qty")
        .agg(
            F.count("*").alias("n"),
            F.sum(quantity).alias("qty_sum"),
            F.count_if(is_large).alias("n_large"),
            safe_div(sum_where(is_large, "quantity"), F.sum(quantity)).alias(
                "large_share"
            ),
        )
        .select("symbol", "n", "qty_sum", "threshold_qty", "n_large", "large_share")
    )
