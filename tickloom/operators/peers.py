"""Exact top-k correlated peers for each symbol, computed with block matrix multiplication.

Symbols are hash-partitioned into tiles and returns are split by day; ``seat`` is a symbol's index within its tile.
The first stage computes moment matrices for each tile pair and day. The second merges them across days and keeps
each symbol's top peers in the other tile. This avoids loading a symbol's full history or a minute's full
cross-section into one task, and represents the full set of pairs as matrix entries instead of rows.
"""

import math
import sys
from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS, bucket_number, time_bucket
from tickloom.runtime import broadcast_if_small, snapshot

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_MINUTES = 5
MIN_DEVIATION = 1e-12
RANKING_DECIMALS = 9
_DAY_MINUTES = DAY_MS // MINUTE_MS
_CANDIDATE_SCHEMA = "tile int, seat int, peer_tile int, peer_seat int, n_minutes bigint, correlation double, score double"


def correlation_peers(
    returns_df: DataFrame, n_peers: int = 5, tile_size: int = 128
) -> DataFrame:
    """Return each symbol's top ``n_peers`` peers by Pearson correlation of ``ret`` over their shared minutes."""
    day = time_bucket(F.col("bucket_ms"), DAY_MS)
    minute_of_day = bucket_number(F.col("bucket_ms") - day, MINUTE_MS).cast("int")
    returns_by_day_df = snapshot(
        returns_df.groupBy("symbol", day.alias("day"))
        .agg(
            F.collect_list(F.struct(minute_of_day.alias("minute"), "ret")).alias(
                "returns"
            )
        )
        .select("symbol", "day", "returns.minute", "returns.ret")
    )
    symbols_df = returns_by_day_df.select("symbol").distinct()
    n_symbols = symbols_df.count()
    n_tiles = max(math.ceil(n_symbols / tile_size), 1)
    # Assign indices in symbol order so tasks can break ties between peers without the symbol names.
    symbol_index_df = snapshot(
        symbols_df.withColumn(
            "tile", F.pmod(F.xxhash64("symbol"), F.lit(n_tiles)).cast("int")
        ).withColumn(
            "seat",
            F.row_number().over(Window.partitionBy("tile").orderBy("symbol")) - 1,
        )
    )
    matrix_size = (symbol_index_df.agg(F.max("seat")).first()[0] or 0) + 1

    def compute_daily_moments(key: tuple, returns_pdf: pd.DataFrame) -> pd.DataFrame:
        _, *tiles = key
        left, right = (
            _day_matrix(returns_pdf[returns_pdf["tile"] == tile], matrix_size)
            for tile in tiles
        )
        return pd.DataFrame([(*tiles, _pair_moments(left, right).tobytes())])

    def find_candidate_peers(
        key: tuple[Any, ...], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        low_tile, high_tile = key
        buffers = (buffer for batch in batches for buffer in batch["moments"])
        moments = reduce(
            _merge_moments,
            (
                np.frombuffer(buffer).reshape(-1, matrix_size, matrix_size)
                for buffer in buffers
            ),
        )
        yield _top_correlated_peers(moments, low_tile, high_tile, n_peers)
        if low_tile != high_tile:
            yield _top_correlated_peers(
                moments.transpose(0, 2, 1), high_tile, low_tile, n_peers
            )

    candidates_df = (
        returns_by_day_df.join(broadcast_if_small(symbol_index_df, n_symbols), "symbol")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .groupBy("day", "low_tile", "high_tile")
        .applyInPandas(
            compute_daily_moments, "low_tile int, high_tile int, moments binary"
        )
        .groupBy("low_tile", "high_tile")
        .applyInPandas(find_candidate_peers, _CANDIDATE_SCHEMA)
        .join(broadcast_if_small(symbol_index_df, n_symbols), ["tile", "seat"])
        .join(
            broadcast_if_small(
                symbol_index_df.toDF("peer", "peer_tile", "peer_seat"), n_symbols
            ),
            ["peer_tile", "peer_seat"],
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("score"), "peer")
    )
    ranked_df = candidates_df.select(
        "symbol", rank.alias("peer_rank"), "peer", "n_minutes", "correlation"
    )
    return ranked_df.where(F.col("peer_rank") <= n_peers)


def _day_matrix(returns_pdf: pd.DataFrame, n_rows: int) -> np.ndarray:
    """Build a symbol-by-minute matrix of one tile's returns for one day, with NaN for missing values."""
    matrix = np.full((n_rows, _DAY_MINUTES), np.nan)
    for symbol_idx, minutes, returns in zip(
        returns_pdf["seat"], returns_pdf["minute"], returns_pdf["ret"]
    ):
        matrix[symbol_idx, minutes] = returns
    return matrix


def _pair_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute moments for every pair of left and right rows over their shared minutes.

    Return six stacked matrices: the count, both means, both sums of squared deviations, and the sum of
    products of deviations.
    """
    has_x, has_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x = np.where(has_x, left, 0)
    y = np.where(has_y, right, 0)
    n = has_x @ has_y.T
    mean_x = x @ has_y.T / np.maximum(n, 1)
    mean_y = has_x @ y.T / np.maximum(n, 1)
    raw_xx, raw_yy = x**2 @ has_y.T, has_x @ (y**2).T
    xx = raw_xx - n * mean_x**2
    yy = raw_yy - n * mean_y**2
    xy = x @ y.T - n * mean_x * mean_y
    # Near-constant returns cause catastrophic cancellation, so recompute those few pairs from centred values.
    is_unstable = (n > 1) & ((xx < 1e-4 * raw_xx) | (yy < 1e-4 * raw_yy))
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        peer_mask = is_unstable[row]
        has_both = has_x[row] * has_y[peer_mask]
        dx = has_both * (x[row] - mean_x[row, peer_mask, None])
        dy = has_both * (y[peer_mask] - mean_y[row, peer_mask, None])
        xx[row, peer_mask], yy[row, peer_mask], xy[row, peer_mask] = np.sum(
            [dx * dx, dy * dy, dx * dy], axis=2
        )
    return np.stack([n, mean_x, mean_y, xx, yy, xy])


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint time periods (Chan, Golub and LeVeque, 1979)."""
    n = first[0] + second[0]
    weight = second[0] / np.maximum(n, 1)
    dx, dy = second[1:3] - first[1:3]
    correction = first[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    return np.stack(
        [
            n,
            first[1] + weight * dx,
            first[2] + weight * dy,
            *(first[3:] + second[3:] + correction),
        ]
    )


def _top_correlated_peers(
    moments: np.ndarray, tile: int, peer_tile: int, n_peers: int
) -> pd.DataFrame:
    """Return the ``n_peers`` most correlated eligible peers in ``peer_tile`` for each symbol in ``tile``."""
    n, _, _, xx, yy, xy = moments
    is_eligible = (n >= MIN_MINUTES) & (np.minimum(xx, yy) > n * MIN_DEVIATION**2)
    if tile == peer_tile:
        np.fill_diagonal(is_eligible, False)
    correlation = np.clip(xy / np.sqrt(np.where(is_eligible, xx * yy, 1)), -1, 1)
    score = np.where(is_eligible, correlation.round(RANKING_DECIMALS), -np.inf)
    rank = np.argsort(-score, axis=1, kind="stable").argsort(axis=1)
    is_top_peer = is_eligible & (rank < n_peers)
    symbol_idx, peer_idx = np.nonzero(is_top_peer)
    return pd.DataFrame(
        {
            "tile": tile,
            "seat": symbol_idx,
            "peer_tile": peer_tile,
            "peer_seat": peer_idx,
            "n_minutes": n[is_top_peer].astype("int64"),
            "correlation": correlation[is_top_peer],
            "score": score[is_top_peer],
        }
    )
