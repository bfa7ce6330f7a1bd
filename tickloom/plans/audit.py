"""Audit table contents and rejected input, persisting rejected records for inspection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, SECOND_MS, receive_ms, time_bucket
from tickloom.runtime import union_all
from tickloom.sources.frames import with_outcome
from tickloom.sources.landing import (
    get_rejected_lines,
    loading_reject_reason,
    record_timestamp,
    record_symbol,
)


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def audit_frame_outcomes(frames: DataFrame, output_dir: str) -> DataFrame:
    """Count frames and bytes per UTC hour and outcome.

    Frames are parsed once into an audit table under ``frame_outcomes``. Its ``dropped=true`` partition holds the
    dropped frames unchanged; for all other frames, only the time, outcome and size are kept.
    """
    audit_df = with_outcome(frames).withColumns(
        {
            "n_bytes": F.octet_length("value").cast("bigint"),
            "value": F.when(F.col("dropped"), F.col("value")),
        }
    )
    return (
        _write_and_reload(audit_df, f"{output_dir}/frame_outcomes", "dropped")
        .groupBy(
            time_bucket(F.unix_millis("recv_ts"), HOUR_MS).alias("hour_ms"), "outcome"
        )
        .agg(
            F.count("*").alias("n_frames"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("n_bytes").alias("max_bytes"),
        )
    )


def quarantine_lines(records: DataFrame, output_dir: str) -> DataFrame:
    """Write log lines that cannot be loaded into a keyed table to ``quarantined_lines`` and return them."""
    return _write_and_reload(
        get_rejected_lines(records, loading_reject_reason()),
        f"{output_dir}/quarantined_lines",
    )


def landing_summary(records: DataFrame) -> DataFrame:
    """Return the line count and time range per log and symbol ('' if the symbol is missing)."""
    symbol = F.coalesce(record_symbol(), F.lit(""))
    received_ms = F.round(record_timestamp() * SECOND_MS).try_cast("bigint")
    return (
        records.select("log_name", symbol.alias("symbol"), received_ms.alias("recv_ms"))
        .groupBy("log_name", "symbol")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("recv_ms").alias("first_recv_ms"),
            F.max("recv_ms").alias("last_recv_ms"),
        )
    )


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and symbol counts, time range and any ``n_trades`` total per ``day`` of each keyed or minute table."""

    def normalize_schema(name: str, df: DataFrame) -> DataFrame:
        time_ms = (
            F.col("bucket_ms")
            if "bucket_ms" in df.columns
            else receive_ms(F.col("recv_unix"))
        )
        n_trades = (
            F.col("n_trades")
            if "n_trades" in df.columns
            else F.lit(None).cast("bigint")
        )
        columns = F.lit(name), "day", "symbol", time_ms, n_trades
        return df.select(*columns).toDF(
            "table_name", "day", "symbol", "time_ms", "n_trades"
        )

    daily_groups = union_all(
        normalize_schema(name, df) for name, df in tables.items()
    ).groupBy("table_name", "day")
    return daily_groups.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.sum("n_trades").alias("n_trades"),
    )
