"""Queries for decoding raw frames and reading CSV logs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import AGG_TRADE, BOOK_TICKER, DEPTH, TICKER, TRADE
from tickloom.plans import audit
from tickloom.plans.load import stage_logs, staging_report
from tickloom.runtime import new_run_folder
from tickloom.sources import frames
from tickloom.sources.dataset import Dataset
from tickloom.sources.landing import find_logs, read_landing_csv, parse_valid_records
from tickloom.streaming.ingest import capture_frames


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each trade frame into a typed row."""
    return frames.decode(Dataset(spark, data_dir).frames(), TRADE)


def decode_agg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each aggregate-trade frame into a typed row."""
    return frames.decode(Dataset(spark, data_dir).frames(), AGG_TRADE)


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each candle frame into a typed row for all three intervals, including open candles."""
    return frames.decode_klines(Dataset(spark, data_dir).frames())


def decode_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each 24-hour ticker frame into a typed row."""
    return frames.decode(Dataset(spark, data_dir).frames(), TICKER)


def decode_book_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each best bid/ask frame into a typed row."""
    return frames.decode(Dataset(spark, data_dir).frames(), BOOK_TICKER)


def decode_depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each depth frame into one typed row per updated price level."""
    return frames.decode(Dataset(spark, data_dir).frames(), DEPTH)


def triage_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames and bytes per hour and outcome, saving dropped frames for inspection."""
    return audit.audit_frame_outcomes(
        Dataset(spark, data_dir).frames(), new_run_folder(spark, "triage")
    )


def capture_frames_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames into the nine CSV logs and summarize the written lines per log and symbol."""
    landing_dir = new_run_folder(spark, "landing")
    capture_frames(
        Dataset(spark, data_dir).frame_stream(), landing_dir
    ).awaitTermination()
    return audit.landing_summary(
        read_landing_csv(spark, landing_dir, find_logs(spark, landing_dir))
    )


def read_landing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trade log into typed rows with their source file ID and line number."""
    return parse_valid_records(
        Dataset(spark, data_dir).landed(), TRADE, keep=["file_id", "line_no"]
    )


def read_landing_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bid and ask logs into one DataFrame of typed rows with their source file ID and line number."""
    return parse_valid_records(
        Dataset(spark, data_dir).landed(), DEPTH, keep=["file_id", "line_no"]
    )


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log lines that cannot be loaded into a keyed table and return them with the rejection reason."""
    return audit.quarantine_lines(
        Dataset(spark, data_dir).landed(), new_run_folder(spark, "quarantine")
    )


def stage_landing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the nine logs as eight typed tables and report line counts per feed."""
    staging = Dataset(spark, new_run_folder(spark, "staging"))
    stage_logs(Dataset(spark, data_dir).landed(), staging)
    return staging_report(staging)
