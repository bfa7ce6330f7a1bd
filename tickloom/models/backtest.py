"""Backtest direction predictions at quoted prices to check whether they are profitable net of the bid-ask spread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import BASIS_POINTS, midpoint
from tickloom.functions.values import safe_div
from tickloom.models.direction import CLASSES
from tickloom.operators.labels import (
    BUCKET_END,
    HORIZON_S,
    horizon_span,
    last_quotes_within,
)
from tickloom.operators.series import (
    MINUTE_KEY,
    snapshot_minute_series,
    running_max,
    running_sum,
)


def backtest(
    scores: DataFrame, quotes: DataFrame, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Enter each scored minute's ``predicted`` position at its closing quote and exit at the horizon's last quote.

    ``gross_bp`` is the mid-to-mid return, and ``net_bp`` is the return from buying at the ask and selling at the bid,
    excluding fees. ``equity_bp`` is the cumulative ``net_bp`` per symbol, and ``drawdown_bp`` is its decline from the
    running peak, which is floored at 0.
    """
    prices = last_quotes_within(
        quotes, {"exit": horizon_span(horizon_s, BUCKET_END)}
    ).select(
        *MINUTE_KEY,
        F.col("best_bid").alias("entry_bid"),
        F.col("best_ask").alias("entry_ask"),
        F.col("exit.best_bid").alias("exit_bid"),
        F.col("exit.best_ask").alias("exit_ask"),
    )
    entry_bid, entry_ask, exit_bid, exit_ask = map(F.col, prices.columns[2:])
    position = F.col("position")
    entry_mid = midpoint(entry_bid, entry_ask)
    pnl = (
        F.when(position > 0, exit_bid - entry_ask)
        .when(position < 0, entry_bid - exit_ask)
        .otherwise(0.0)
    )
    net_bp = BASIS_POINTS * safe_div(pnl, entry_mid)
    gross_bp = BASIS_POINTS * safe_div(
        position * (midpoint(exit_bid, exit_ask) - entry_mid), entry_mid
    )

    positions = scores.select(
        *MINUTE_KEY, *CLASSES.values(), F.col("predicted").alias("position")
    )
    trades = positions.join(prices, MINUTE_KEY).withColumns(
        {"gross_bp": gross_bp, "net_bp": net_bp, "equity_bp": net_bp}
    )
    trades, series = snapshot_minute_series(trades)
    equity = running_sum(trades, ["equity_bp"], series).withColumn(
        "peak", F.greatest("equity_bp", F.lit(0.0))
    )
    drawdown = F.col("peak") - F.col("equity_bp")
    return (
        running_max(equity, ["peak"], series)
        .withColumn("drawdown_bp", drawdown)
        .drop("peak")
    )
