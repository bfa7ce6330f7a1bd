"""Key constraints, deduplication and merge strategies for keyed tables: first-write-wins and last-write-wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feeds import DEPTH, RECEIVE_TIMESTAMP_FIELDS, SIDES, Feed
from tickloom.functions.values import finite_sql


def null_non_finite(df: DataFrame) -> DataFrame:
    exprs = (
        f"{finite_sql(name)} AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_valid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows that satisfy the feed's constraints: non-null key columns and, for depth, a valid side."""
    valid_key_df = null_non_finite(df).filter(all_not_null(feed.key))
    return (
        valid_key_df.filter(F.col("side").isin(*SIDES))
        if feed is DEPTH
        else valid_key_df
    )


def check_constraints(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``reason`` column stating why ``filter_valid_rows`` would reject each row, or null if it is valid."""
    reason = F.when(~all_not_null(feed.key), "null_key")
    if feed is DEPTH:
        reason = reason.when(~F.col("side").isin(*SIDES), "bad_side")
    return null_non_finite(df).withColumn("reason", reason)


def rejected_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid rows in a schema shared by all feeds, with each row serialized as JSON in ``record``."""
    record = F.to_json(F.expr(f"struct({', '.join(feed.columns)})")).alias("record")
    rejected_df = check_constraints(df, feed).filter(F.col("reason").isNotNull())
    return rejected_df.select(
        F.lit(feed.name).alias("feed"), "reason", "recv_unix", record
    )


def arrival_rank(
    feed: Feed, columns: Sequence[str], delivery: str | None = None
) -> Column:
    """Rank rows within each key by receive timestamps, then by the remaining columns in order, nulls last.

    If given, ``delivery`` names a delivery sequence column that takes precedence over the timestamps.
    """
    arrival_cols = [
        *filter(None, [delivery]),
        *(field.name for field in RECEIVE_TIMESTAMP_FIELDS),
    ]
    tiebreak_cols = [name for name in columns if name not in (*feed.key, *arrival_cols)]
    order_by = ", ".join(f"{name} NULLS LAST" for name in arrival_cols + tiebreak_cols)
    # Put the id first: it is nearly unique, so the sort can resolve comparisons from its eight-byte prefix alone.
    return F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(feed.key[1:])}, symbol ORDER BY {order_by})"
    )


def deduplicate_by_arrival(
    df: DataFrame, feed: Feed, delivery: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first valid row to arrive.

    Spark applies the rank filter both before and after the shuffle, so a heavily duplicated key shuffles
    only one row per input partition.
    """
    ranked_df = filter_valid_rows(df, feed).withColumn(
        "_rank", arrival_rank(feed, df.columns, delivery)
    )
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def insert_ignore(existing_df: DataFrame, batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows to insert in a first-write-wins load: deduplicated batch rows whose keys are new."""
    return (
        deduplicate_by_arrival(batch_df, feed)
        .join(existing_df.select(*feed.key), list(feed.key), "left_anti")
        .select(feed.columns)
    )


def upsert(
    existing_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the result of a last-write-wins merge: replace matching rows in full, insert new ones and keep the rest."""
    return existing_df.join(
        batch_df.select(*key_cols), list(key_cols), "left_anti"
    ).unionByName(batch_df)


def enforce_key(
    df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all rows unchanged, failing the job on a duplicate key or a null in a key or required column."""
    key_count = F.count("*").over(Window.partitionBy(*key_cols))
    is_valid = all_not_null([*key_cols, *required_cols]) & (F.col("_copies") == 1)
    message = F.concat(
        F.lit("Repeated key or missing required value at "),
        F.to_json(F.struct(*key_cols)),
    )
    return (
        df.withColumn("_copies", key_count)
        .filter(F.assert_true(is_valid, message).isNull())
        .drop("_copies")
    )
