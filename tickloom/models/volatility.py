"""Recursive volatility models over each symbol's full history of minute returns.

Both recursions are linear in their state, so a day of returns updates the state as
``decay * state + gain``. These two values per day determine every day's initial state, after which
all days can be processed in parallel.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS
from tickloom.operators.series import (
    BLOCK,
    MINUTE_KEY,
    MINUTE_SERIES,
    SeriesSpec,
    with_decayed_carry,
)
from tickloom.runtime import broadcast_if_small, snapshot

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PERSISTENCE = 0.99
_GARCH_RESULT_COLUMNS = ["alpha", "beta", "loss", "next_variance"]


def ewma_volatility(
    returns: DataFrame, decay: float = 0.94, jump_factor: float = 4.0
) -> DataFrame:
    """Add ``ewma_vol``, the square root of the exponentially weighted mean of ``ret`` squared, and ``is_jump``.

    The mean is initialized with the symbol's first squared return and is never reset. A jump is a return whose
    magnitude exceeds ``jump_factor`` times the previous volatility.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not {decay}.")
    # Within a block the recursion is a running sum weighted by decay ** -row. Cap the block width to avoid overflow.
    series = SeriesSpec(
        block_width=min(DAY_MS, max(int(200 / -math.log(decay)), 1) * MINUTE_MS)
    )
    window = series.within_block()
    sq_ret = F.col("ret") * F.col("ret")
    row_num = F.col("row")
    prior_sum = F.sum(sq_ret * F.pow(F.lit(decay), -row_num)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_decay = F.pow(F.lit(decay), row_num - 1)
    blocks = snapshot(
        series.with_block(returns)
        .withColumn("row", F.row_number().over(window))
        .withColumn(
            "gained", (1 - decay) * cumulative_decay * F.coalesce(prior_sum, F.lit(0.0))
        )
    )

    summaries = blocks.groupBy("symbol", BLOCK).agg(
        F.pow(F.lit(decay), F.count("*")).alias("decay"),
        F.max_by(decay * F.col("gained") + (1 - decay) * sq_ret, row_num).alias("gain"),
        F.min_by(sq_ret, row_num).alias("first_square"),
    )
    is_first = F.row_number().over(series.across_blocks()) == 1
    # Seeding with the first squared return is equivalent to an infinite history of that value.
    seed = F.when(F.col("is_first"), F.col("first_square")).otherwise(0.0)
    seeded = summaries.withColumn("is_first", is_first).withColumn(
        "gain", F.col("gain") + F.col("decay") * seed
    )
    initial_variance = (seed + F.col("carry")).alias("start")
    initial_states = with_decayed_carry(seeded, ["symbol"]).select(
        "symbol", BLOCK, "is_first", initial_variance
    )

    prev_variance = cumulative_decay * F.col("start") + F.col("gained")
    has_history = ~F.col("is_first") | (row_num > 1)
    return blocks.join(initial_states, ["symbol", BLOCK]).select(
        *MINUTE_KEY,
        "ret",
        F.sqrt(decay * prev_variance + (1 - decay) * sq_ret).alias("ewma_vol"),
        (
            has_history
            & (prev_variance > 0)
            & (F.abs("ret") > jump_factor * F.sqrt(prev_variance))
        ).alias("is_jump"),
    )


def fit_garch(returns: DataFrame, min_returns: int = 5) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next minute's volatility.

    The long-run variance is the mean squared return. The Gaussian loss has local minima, so ``alpha`` and
    ``beta`` are found by grid search: first in steps of 0.05, then in steps of 0.01 around the best pair.
    """
    days = snapshot(
        MINUTE_SERIES.with_block(returns)
        .groupBy("symbol", BLOCK)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket_ms", "ret")))["ret"].alias(
                "returns"
            )
        )
    )
    coarse_grid = F.lit([step / 20 for step in range(20)])
    coarse_fit = snapshot(
        _grid_search(
            days.withColumns({"alphas": coarse_grid, "betas": coarse_grid}), min_returns
        )
    )

    def refine_grid(param_col: str) -> Column:
        hundredths = F.round(100 * F.col(param_col)).cast("int")
        return F.transform(
            F.sequence(F.greatest(hundredths - 4, F.lit(0)), hundredths + 4),
            lambda step: step / 100,
        )

    fine_grids = coarse_fit.select(
        "symbol",
        refine_grid("alpha").alias("alphas"),
        refine_grid("beta").alias("betas"),
    )
    return _grid_search(
        days.join(broadcast_if_small(fine_grids, coarse_fit.count()), "symbol"),
        min_returns,
    )


def _grid_search(days: DataFrame, min_returns: int) -> DataFrame:
    """Find each symbol's lowest-loss pair from its ``alphas`` and ``betas``, which must be sorted ascending.

    The variance relative to its long-run level is ``1 + alpha * excess``, where ``excess`` sums past normalized
    squared returns minus one, decayed by ``beta``. One recursion per ``beta`` therefore covers every ``alpha``.
    """
    grid_udf = F.pandas_udf(
        _evaluate_param_grid,
        ", ".join(f"{name} array<double>" for name in _GARCH_RESULT_COLUMNS),
    )
    udf_input = F.struct("returns", "variance", "excess", "alphas", "betas")
    symbol_stats = [F.max(name).alias(name) for name in ("n_returns", "variance")]
    return (
        days.join(_starting_excess(days, min_returns), ["symbol", BLOCK])
        .select(
            "symbol",
            BLOCK,
            "n_returns",
            "variance",
            grid_udf(udf_input).alias("outcomes"),
        )
        .select("*", "outcomes.*")
        .select(
            "symbol",
            BLOCK,
            "n_returns",
            "variance",
            F.inline(F.arrays_zip(*_GARCH_RESULT_COLUMNS)),
        )
        .groupBy("symbol", "alpha", "beta")
        .agg(
            *symbol_stats,
            F.sum("loss").alias("loss"),
            F.max_by("next_variance", BLOCK).alias("next_variance"),
        )
        .groupBy("symbol")
        .agg(
            *symbol_stats,
            F.min(F.struct("loss", "alpha", "beta", "next_variance")).alias("best"),
        )
        .select(
            "symbol",
            "n_returns",
            F.sqrt("variance").alias("long_run_vol"),
            "best.alpha",
            "best.beta",
            (F.col("best.loss") / F.col("n_returns")).alias("loss"),
            F.sqrt(F.col("variance") * F.col("best.next_variance")).alias("next_vol"),
        )
    )


def _starting_excess(days: DataFrame, min_returns: int) -> DataFrame:
    """Compute the long-run variance and each day's initial excess per beta, for symbols that can be fitted."""
    window = Window.partitionBy("symbol", "beta")
    beta = F.col("beta")
    n_returns = F.sum("n").over(window)
    summaries = (
        days.withColumn(
            "squares",
            F.aggregate("returns", F.lit(0.0), lambda acc, ret: acc + ret * ret),
        )
        .withColumn("beta", F.explode("betas"))
        .withColumn(
            "decayed",
            F.aggregate("returns", F.lit(0.0), lambda acc, ret: beta * acc + ret * ret),
        )
        .select(
            "symbol", BLOCK, "beta", F.size("returns").alias("n"), "squares", "decayed"
        )
    )
    decay = F.pow(beta, F.col("n"))
    gain = F.col("decayed") / F.col("variance") - (1 - decay) / (1 - beta)
    eligible = (
        summaries.withColumns(
            {
                "n_returns": n_returns,
                "variance": F.sum("squares").over(window) / n_returns,
            }
        )
        .where((F.col("n_returns") >= min_returns) & (F.col("variance") > 0))
        .withColumns({"decay": decay, "gain": gain})
    )
    return (
        with_decayed_carry(eligible, ["symbol", "beta"])
        .groupBy("symbol", BLOCK, "n_returns")
        .agg(
            F.min_by("variance", "beta").alias("variance"),
            F.sort_array(F.collect_list(F.struct("beta", "carry")))["carry"].alias(
                "excess"
            ),
        )
    )


def _pad_rows(rows: pd.Series, fill_value: float) -> np.ndarray:
    lengths = rows.map(len).to_numpy()
    matrix = np.full((len(rows), lengths.max(initial=0)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate([[], *rows])
    return matrix


def _evaluate_param_grid(days: pd.DataFrame) -> pd.DataFrame:
    """Compute the total loss and end-of-day relative variance for each day and valid parameter pair.

    Vectorized over all days and pairs in the batch. Days are sorted longest first, so the active ones form a prefix.
    """
    days = days.sort_values("returns", key=lambda returns: -returns.map(len))
    lengths = days["returns"].map(len).to_numpy()
    sq_returns = (
        _pad_rows(days["returns"], 0.0) ** 2 / days["variance"].to_numpy()[:, None]
    ).T.copy()
    alphas = _pad_rows(days["alphas"], np.inf)
    betas = _pad_rows(days["betas"], np.inf)
    day_idx, alpha_idx, beta_idx = np.nonzero(
        alphas[:, :, None] + betas[:, None, :] <= MAX_PERSISTENCE
    )
    alpha = alphas[day_idx, alpha_idx]
    beta = betas[day_idx, beta_idx]
    excess = _pad_rows(days["excess"], 0.0)[day_idx, beta_idx]
    loss = np.zeros(len(day_idx))
    for sq_ret_by_day, n_active in zip(
        sq_returns, np.searchsorted(-lengths[day_idx], -np.arange(len(sq_returns)))
    ):
        active = slice(n_active)
        sq_ret = sq_ret_by_day[day_idx[active]]
        variance = 1 + alpha[active] * excess[active]
        loss[active] += np.log(variance) + sq_ret / variance
        excess[active] = beta[active] * excess[active] + (sq_ret - 1)
    split_points = np.searchsorted(day_idx, np.arange(1, len(days)))
    columns = (
        np.split(values, split_points)
        for values in (alpha, beta, loss, 1 + alpha * excess)
    )
    return pd.DataFrame(
        dict(zip(_GARCH_RESULT_COLUMNS, columns)), index=days.index
    ).sort_index()
