"""The 30 model features for each symbol and minute.

Feature values depend on the order of the steps: drop unlabelled minutes, derive features from unimputed inputs,
forward-fill, then impute the remaining nulls with medians. Lags and windows count rows after filtering.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import cyclic_time_features
from tickloom.functions.market import (
    direction_label,
    imbalance,
    microprice,
    premium_bp,
    quote_staleness_ms,
    spread_bp,
)
from tickloom.functions.rolling import (
    log_return,
    realized_vol,
    rolling_zscore,
    row_diff,
)
from tickloom.operators.keyed import null_non_finite
from tickloom.operators.labels import is_labelled
from tickloom.operators.medians import fill_median
from tickloom.operators.series import (
    MINUTE_KEY,
    MINUTE_SERIES,
    SeriesSpec,
    forward_fill,
    snapshot_minute_series,
    with_lookback,
)
from tickloom.runtime import snapshot

# The exported feature columns, in the order that consumers rely on.
FEATURES = (
    "n_trades",
    "qty_sum",
    "vwap",
    "imb",
    "spread",
    "mid",
    "vol5m",
    "last_price",
    "spread_bp",
    "d_spread_bp",
    "quote_staleness_ms",
    "ret_1m",
    "ret_2m",
    "ret_5m",
    "rv_3m",
    "rv_10m",
    "taker_imb",
    "taker_qty_tot",
    "taker_qty_z_30",
    "depth_imb_top1",
    "microprice_premium_bp",
    "vwap_premium_bp",
    "d_imb_1m",
    "imb_z_30",
    "spread_z_30",
    "qty_sum_z_30",
    "min_sin",
    "min_cos",
    "hour_sin",
    "hour_cos",
)
MARKET_FEATURES = tuple(
    name for name in FEATURES if not name.endswith(("_sin", "_cos"))
)
PRICE_LEVELS = ("vwap", "mid", "last_price")
ZSCORE_ROWS = 30
# The z-scores have the longest lookback of any feature.
LOOKBACK_ROWS = ZSCORE_ROWS - 1

FeatureGroup = Callable[[WindowSpec], dict[str, Column]]


def merge_features(
    quotes: DataFrame,
    trades: DataFrame | None = None,
    depth: DataFrame | None = None,
    volatility: DataFrame | None = None,
) -> DataFrame:
    """Left-join feature inputs from the other minute tables onto the labelled rows of ``horizon_mid``."""
    inputs = (
        (trades, ["n_trades", "qty_sum", "vwap", "taker_buy_qty", "taker_sell_qty"]),
        (depth, ["imb"]),
        (volatility, ["vol5m", F.col("px_close").alias("last_price")]),
    )
    merged_df = quotes.filter(is_labelled())
    for input_df, columns in inputs:
        if input_df is not None:
            merged_df = merged_df.join(
                input_df.select(*MINUTE_KEY, *columns), MINUTE_KEY, "left"
            )
    return merged_df


def top_of_book_features() -> dict[str, Column]:
    qty_cols = F.col("bid_qty"), F.col("ask_qty")
    return {
        "quote_staleness_ms": quote_staleness_ms(
            F.col("bucket_ms"), F.col("src_ts_ms")
        ),
        "depth_imb_top1": imbalance(*qty_cols),
        "microprice_premium_bp": premium_bp(
            microprice(F.col("best_bid"), F.col("best_ask"), *qty_cols), F.col("mid")
        ),
    }


def taker_qty_tot() -> Column:
    """Return total taker volume. It is 0 for minutes without trades, so it is never imputed."""
    return F.coalesce(F.col("taker_buy_qty") + F.col("taker_sell_qty"), F.lit(0.0))


def trade_features() -> dict[str, Column]:
    return {
        "taker_imb": imbalance(F.col("taker_buy_qty"), F.col("taker_sell_qty")),
        "taker_qty_tot": taker_qty_tot(),
        "vwap_premium_bp": premium_bp(F.col("vwap"), F.col("mid")),
    }


def spread_features(series: WindowSpec) -> dict[str, Column]:
    relative_spread = spread_bp(F.col("spread"), F.col("mid"))
    return {
        "spread_bp": relative_spread,
        "d_spread_bp": row_diff(relative_spread, series),
        "spread_z_30": rolling_zscore(F.col("spread"), series, ZSCORE_ROWS),
    }


def return_features(series: WindowSpec) -> dict[str, Column]:
    returns = {
        f"ret_{lag}m": log_return(F.col("mid"), series, lag) for lag in (1, 2, 5)
    }
    return {
        **returns,
        **{
            f"rv_{n_rows}m": realized_vol(returns["ret_1m"], series, n_rows)
            for n_rows in (3, 10)
        },
    }


def volume_zscores(series: WindowSpec) -> dict[str, Column]:
    return {
        "qty_sum_z_30": rolling_zscore(F.col("qty_sum"), series, ZSCORE_ROWS),
        "taker_qty_z_30": rolling_zscore(taker_qty_tot(), series, ZSCORE_ROWS),
    }


def imbalance_features(series: WindowSpec) -> dict[str, Column]:
    return {
        "d_imb_1m": row_diff(F.col("imb"), series),
        "imb_z_30": rolling_zscore(F.col("imb"), series, ZSCORE_ROWS),
    }


def with_rolling(
    minute_df: DataFrame,
    *feature_groups: FeatureGroup,
    series: SeriesSpec = MINUTE_SERIES,
) -> DataFrame:
    """Add groups of rolling features using a single shuffle and sort."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            name: expr
            for group in feature_groups
            for name, expr in group(window).items()
        }

    return with_lookback(minute_df, LOOKBACK_ROWS, build_features, series)


def derive_features(
    merged_df: DataFrame, series: SeriesSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the 30 unimputed features and the ``keep`` columns from a complete ``merge_features`` table."""
    base_df = merged_df.withColumns(
        {
            "n_trades": F.col("n_trades").cast("double"),
            **top_of_book_features(),
            **trade_features(),
            **cyclic_time_features(F.col("bucket_ms")),
        }
    )
    rolling_df = with_rolling(
        base_df,
        spread_features,
        return_features,
        volume_zscores,
        imbalance_features,
        series=series,
    )
    features_df = null_non_finite(rolling_df.selectExpr(*MINUTE_KEY, *FEATURES, *keep))
    # The downstream forward fill reads a block-partitioned series twice, so snapshot it to avoid recomputing the windows.
    return features_df if series.block_width is None else snapshot(features_df)


def impute(
    minute_df: DataFrame, columns: Sequence[str], series: SeriesSpec = MINUTE_SERIES
) -> DataFrame:
    """Forward-fill each symbol's values, then fill leading nulls with the median across all symbols.

    The median is computed after the forward fill and includes later rows, so leading rows have slight look-ahead bias.
    """
    return fill_median(forward_fill(minute_df, columns, series), columns)


def feature_matrix(merged_df: DataFrame, label_col: str) -> DataFrame:
    """Return the key, the 30 imputed features and the label from a complete ``merge_features`` table."""
    merged_df, series = snapshot_minute_series(merged_df)
    labelled_df = merged_df.withColumn(
        label_col, direction_label(F.col("horizon_mid"), F.col("mid"))
    )
    return impute(
        derive_features(labelled_df, series, keep=[label_col]), FEATURES, series
    )
