"""Price, spread and imbalance expressions for a single quote or minute bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS
from tickloom.functions.values import safe_div

BASIS_POINTS = 10_000.0


def midpoint(bid: Column, ask: Column) -> Column:
    """Return the average of the bid and ask, even for a crossed quote."""
    return (ask + bid) / 2


def spread_mid(bid: Column, ask: Column) -> dict[str, Column]:
    """Return the ``spread`` and ``mid`` columns. Both are null for a crossed quote."""
    return {
        "spread": F.when(ask >= bid, ask - bid),
        "mid": F.when(ask >= bid, midpoint(bid, ask)),
    }


def spread_bp(spread: Column, mid: Column) -> Column:
    return BASIS_POINTS * safe_div(spread, mid)


def quoted_spread_bp(bid: Column, ask: Column) -> Column:
    """Return the quoted spread in basis points of the mid. It is negative for a crossed quote."""
    return spread_bp(ask - bid, midpoint(bid, ask))


def premium_bp(price: Column, mid: Column) -> Column:
    """Return the premium of ``price`` over the mid, in basis points."""
    return BASIS_POINTS * safe_div(price - mid, mid)


def imbalance(buy_qty: Column, sell_qty: Column) -> Column:
    """Return the imbalance from -1 (sell side only) to 1 (buy side only), or null if the total is zero."""
    return safe_div(buy_qty - sell_qty, buy_qty + sell_qty)


def microprice(bid: Column, ask: Column, bid_qty: Column, ask_qty: Column) -> Column:
    """Return the size-weighted mid, skewed towards the thinner side of the book, which tends to deplete first."""
    return safe_div(ask * bid_qty + bid * ask_qty, bid_qty + ask_qty)


def quote_staleness_ms(bucket_ms: Column, quote_ts_ms: Column) -> Column:
    """Return the age of a quote at the end of its minute bucket."""
    return bucket_ms + MINUTE_MS - quote_ts_ms


def log_ratio(price: Column, prev_price: Column) -> Column:
    return F.log(safe_div(price, prev_price))


def direction_label(horizon_mid: Column, mid: Column) -> Column:
    """Return the sign (-1, 0 or 1) of the mid-price change over the horizon, with no dead band."""
    return F.signum(horizon_mid - mid).try_cast("tinyint")
