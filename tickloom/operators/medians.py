"""Exact medians for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import double_sql
from tickloom.runtime import broadcast_if_small, snapshot_with_metrics, snapshot

# Spark's exact median keeps a group's distinct values in one task's memory. Groups up to this size fit safely.
MAX_DIRECT_VALUES = 100_000


def exact_medians(df: DataFrame, keys: Sequence[str], max_group_size: int) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per group, averaging the two middle values for even counts.

    Keys must not be null. ``max_group_size`` may be an upper bound; it only affects the query plan, never the
    result. Large groups take two passes. A quantile sketch finds bounds guaranteed to contain the middle ranks.
    Clamping to those bounds preserves the median while leaving only about ``sqrt(n)`` distinct values.
    """
    values_df = df.select(*keys, "value").filter(F.col("value").isNotNull())
    if max_group_size > MAX_DIRECT_VALUES:
        accuracy = max(math.isqrt(max_group_size), 10)
        # The sketch's rank error is at most n / accuracy; triple it to cover rounding and the second middle value.
        margin = 3 / accuracy
        bounds_df = snapshot(
            values_df.groupBy(*keys)
            .agg(
                F.count("*").alias("n"),
                F.percentile_approx(
                    "value", [0.5 - margin, 0.5 + margin], accuracy
                ).alias("bounds"),
            )
            .filter(F.col("n") > max(accuracy, MAX_DIRECT_VALUES))
        )
        clamped_value = F.least(
            F.greatest("value", F.col("bounds")[0]), F.col("bounds")[1]
        )
        joined_df = values_df.join(
            broadcast_if_small(bounds_df, bounds_df.count()), list(keys), "left"
        )
        values_df = joined_df.withColumn("value", clamped_value)
    return values_df.groupBy(*keys).agg(F.median("value").alias("median"))


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``name`` and ``value``."""
    doubles_df = df.selectExpr(
        *keep, *(f"double({name}) AS {name}" for name in columns)
    )
    return doubles_df.unpivot(list(keep), None, "name", "value")


def column_medians(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    if not columns:
        return {}
    return dict(exact_medians(stack_columns(df, columns), ["name"], n_rows).collect())


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's median over all rows. All-null columns stay null.

    The input is materialized once as a snapshot, and the same pass identifies the columns that contain nulls.
    """
    df, (n_rows, *non_null_counts) = snapshot_with_metrics(
        df, F.count("*"), *map(F.count, columns)
    )
    cols_to_impute = [
        name for name, n in zip(columns, non_null_counts) if n and n < n_rows
    ]
    medians = column_medians(df, cols_to_impute, n_rows)
    fill_exprs = {
        name: f"coalesce({name}, {double_sql(median)}) AS {name}"
        for name, median in medians.items()
    }
    return df.selectExpr(*(fill_exprs.get(name, name) for name in df.columns))
