"""Per-minute metrics and labels computed from the staged feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import BOOK_TICKER, DEPTH, TICKER, TRADE
from tickloom.operators import labels, minutes
from tickloom.operators.features import impute
from tickloom.operators.series import MINUTE_KEY
from tickloom.plans.metrics import build_metrics
from tickloom.sources.dataset import Dataset
from tickloom.sources.warehouse import Warehouse


def minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, volume and VWAP per symbol and minute."""
    return minutes.minute_trades(Dataset(spark, data_dir).ticks(TRADE)).drop(
        "taker_buy_qty", "taker_sell_qty"
    )


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker buy and sell volume per symbol and minute."""
    totals = minutes.minute_trades(Dataset(spark, data_dir).ticks(TRADE))
    return totals.select(
        *MINUTE_KEY,
        "taker_buy_qty",
        "taker_sell_qty",
        F.col("n_trades").alias("trade_count")
    )


def minute_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing bid, ask, spread and mid price per symbol and minute."""
    closing_quotes = minutes.spreads(Dataset(spark, data_dir).ticks(BOOK_TICKER))
    return closing_quotes.select(
        *MINUTE_KEY, "best_bid", "best_ask", "spread", "mid", "src_ts_ms"
    )


def book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's bid/ask size imbalance in the last active second of each minute."""
    return minutes.book_imbalance(Dataset(spark, data_dir).ticks(DEPTH))


def rolling_vol_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute closing prices, returns and the mean absolute return over a five-row rolling window."""
    return minutes.rolling_vol_5m(Dataset(spark, data_dir).ticks(TICKER))


def build_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five per-minute tables and return the joined ``features_minute`` table."""
    warehouse = Warehouse.for_one_run(spark)
    build_metrics(warehouse, Dataset(spark, data_dir).ticks)
    return warehouse.minute_table("features_minute").read()


def impute_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trade and quote metrics; ``n_missing`` is each row's null count before imputation."""
    data = Dataset(spark, data_dir)
    metric_cols = ["n_trades", "qty_sum", "vwap", "spread", "mid"]
    joined = minutes.minute_trades(data.ticks(TRADE)).join(
        minutes.spreads(data.ticks(BOOK_TICKER)), MINUTE_KEY, "full"
    )
    n_missing = sum(F.col(name).isNull().cast("int") for name in metric_cols).alias(
        "n_missing"
    )
    return impute(
        joined.select(
            *MINUTE_KEY,
            *(F.col(name).cast("double") for name in metric_cols),
            n_missing
        ),
        metric_cols,
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default label by comparing the mid price 30 seconds into each minute with its closing mid."""
    return labels.direction_labels(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the mid-price direction 10, 30, 60 and 300 seconds after the end of each minute."""
    return labels.forward_labels(Dataset(spark, data_dir).ticks(BOOK_TICKER))


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the default label relates to quote staleness and the true forward direction."""
    return labels.label_leakage(Dataset(spark, data_dir).ticks(BOOK_TICKER))
