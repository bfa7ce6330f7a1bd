"""Lags and rolling statistics over an ordered window. All are row-based, so time gaps are ignored."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.market import log_ratio
from tickloom.functions.values import safe_div

MIN_PERIODS = 5
# A standard deviation this small relative to the mean is rounding noise and would give a meaningless z-score.
FLAT_STDDEV_THRESHOLD = 1e-6


def trailing_window(series: WindowSpec, rows: int) -> WindowSpec:
    """Return a window frame covering the current row and the ``rows - 1`` preceding rows."""
    return series.rowsBetween(1 - rows, 0)


def row_diff(value: Column, series: WindowSpec) -> Column:
    return value - F.lag(value).over(series)


def simple_return(price: Column, series: WindowSpec) -> Column:
    return safe_div(price, F.lag(price).over(series)) - 1


def log_return(price: Column, series: WindowSpec, lag: int) -> Column:
    return log_ratio(price, F.lag(price, lag).over(series))


def realized_vol(
    value: Column, series: WindowSpec, rows: int, min_periods: int = MIN_PERIODS
) -> Column:
    """Return the rolling population stddev, or null with fewer than ``min(min_periods, rows)`` non-null values."""
    window = trailing_window(series, rows)
    return F.when(
        F.count(value).over(window) >= min(min_periods, rows),
        F.stddev_pop(value).over(window),
    )


def rolling_zscore(
    value: Column, series: WindowSpec, rows: int, min_periods: int = MIN_PERIODS
) -> Column:
    """Return the rolling z-score, or null for a near-constant window. Nulls count as rows but not as observations."""
    mean = F.avg(value).over(trailing_window(series, rows))
    stddev = realized_vol(value, series, rows, min_periods)
    return F.when(
        stddev > FLAT_STDDEV_THRESHOLD * F.abs(mean), safe_div(value - mean, stddev)
    )
