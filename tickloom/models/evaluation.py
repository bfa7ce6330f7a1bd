"""Evaluation of the features and the direction model. Each function scans its feature matrix more than once."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.values import safe_div
from tickloom.models.direction import CLASSES, DirectionModel, evaluation_metrics
from tickloom.models.scaling import Scaling
from tickloom.operators.medians import stack_columns
from tickloom.operators.series import SeriesSpec, running_sum
from tickloom.runtime import (
    broadcast_if_small,
    map_concurrently,
    snapshot_with_metrics,
    create_small_dataframe,
    snapshot,
    union_all,
)

FOLD_SCHEMA = (
    "fold int, test_start_ms bigint, n_train bigint, n_test bigint, "
    "baseline_log_loss double, log_loss double, accuracy double"
)


def minutes_at(
    matrix: DataFrame, select_indexes: Callable[[int], Sequence[int]]
) -> list[int | None]:
    """Look up sorted distinct minutes by zero-based index. ``select_indexes`` maps the minute count to the indexes."""
    minutes = snapshot(matrix.select("bucket_ms").distinct())
    ranks = [index + 1 for index in select_indexes(minutes.count())]
    ranked = running_sum(
        minutes.withColumn("place", F.lit(1).cast("bigint")),
        ["place"],
        SeriesSpec(keys=()),
    )
    minute_by_rank = dict(
        ranked.filter(F.col("place").isin(ranks)).select("place", "bucket_ms").collect()
    )
    return [minute_by_rank.get(rank) for rank in ranks]


def split_by_time(
    matrix: DataFrame, training_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split into the earliest ``training_percent`` of minutes and the rest. A random split would leak future data."""
    (cutoff_ms,) = minutes_at(
        matrix, lambda n_minutes: [n_minutes * training_percent // 100]
    )
    is_train = F.lit(True) if cutoff_ms is None else F.col("bucket_ms") < cutoff_ms
    return matrix.filter(is_train), matrix.filter(~is_train)


def walk_forward(
    matrix: DataFrame, features: Sequence[str], label: str, n_blocks: int = 5
) -> DataFrame:
    """Run walk-forward validation: test on each time block after the first, training on all earlier blocks.

    The baseline always predicts the smoothed class frequencies of the training set.
    """
    starts = minutes_at(
        matrix,
        lambda n_minutes: [
            -(-block * n_minutes // n_blocks) for block in range(1, n_blocks)
        ],
    )
    boundary_flags = (
        (F.col("bucket_ms") >= start).cast("int")
        for start in starts
        if start is not None
    )
    df = matrix.withColumn("block", sum(boundary_flags, F.lit(0)))
    counts = {
        (block, value): n
        for block, value, n in df.groupBy("block", label).count().collect()
    }

    def evaluate_fold(fold: int) -> tuple | None:
        train_counts = {
            value: sum(counts.get((block, value), 0) for block in range(fold))
            for value in CLASSES
        }
        test_counts = {value: counts.get((fold, value), 0) for value in CLASSES}
        n_train = sum(train_counts.values())
        n_test = sum(test_counts.values())
        if not n_train or not n_test:
            return None
        baseline = -sum(
            n * math.log((train_counts[c] + 1) / (n_train + len(CLASSES)))
            for c, n in test_counts.items()
        )
        model = DirectionModel.fit(df.filter(F.col("block") < fold), features, label)
        metrics = (
            model.score(df.filter(F.col("block") == fold))
            .agg(*evaluation_metrics(label))
            .first()
        )
        return fold, starts[fold - 1], n_train, n_test, baseline / n_test, *metrics

    folds = map_concurrently(matrix.sparkSession, evaluate_fold, range(1, n_blocks))
    return create_small_dataframe(
        matrix.sparkSession, [fold for fold in folds if fold], FOLD_SCHEMA
    )


def rank_features(matrix: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Profile each feature and rank it by its absolute correlation with the label."""
    value = F.col("value")
    target = F.when(value.isNotNull(), F.col(label).cast("double"))
    has_variance = (F.min(value) < F.max(value)) & (F.min(target) < F.max(target))
    correlation = safe_div(
        F.covar_pop(value, target), F.stddev_pop(value) * F.stddev_pop(target)
    )
    all_features = create_small_dataframe(
        matrix.sparkSession, [(name,) for name in features], "name string"
    )
    profiles = (
        stack_columns(matrix, features, keep=[label])
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy(F.col("name").alias("feature"))
        .agg(
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("deviation"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
    # There is one profile per feature, so they can be ranked inside a single array.
    sort_key = F.coalesce(-F.round(F.abs("correlation"), 9), F.lit(1.0))
    ordered = profiles.agg(
        F.sort_array(F.collect_list(F.struct(sort_key, *profiles.columns))).alias(
            "profiles"
        )
    )
    return ordered.select(F.posexplode("profiles").alias("index", "profile")).select(
        *(f"profile.{name}" for name in profiles.columns),
        (F.col("index") + 1).alias("signal_rank"),
    )


def feature_drift(
    history: DataFrame,
    recent: DataFrame,
    features: Sequence[str],
    pooled: Sequence[str] = (),
) -> DataFrame:
    """Measure drift for each feature that has non-null values in both ``history`` and ``recent``.

    Symbols differ widely in scale, so values are binned by the historical deciles of their own symbol.
    The ``pooled`` features, such as non-stationary price levels, use deciles across all symbols. ``psi`` is the
    population stability index over the ten bins, with the history reweighted to the recent symbol mix; a value above
    0.25 is a common signal to retrain. ``decile_shift`` is the mean upward shift in bins.
    """
    value = F.col("value")
    key_cols = ["name", "scope"]

    def unpivot(df: DataFrame) -> DataFrame:
        scope = F.when(F.col("name").isin(*pooled), "").otherwise(F.col("symbol"))
        return (
            stack_columns(df, features, keep=["symbol"])
            .filter(value.isNotNull())
            .withColumn("scope", scope)
        )

    deciles_agg = F.percentile_approx(value, [i / 10 for i in range(1, 10)]).alias(
        "deciles"
    )
    deciles, (n_scopes,) = snapshot_with_metrics(
        unpivot(history).groupBy(*key_cols).agg(deciles_agg), F.count("*")
    )
    values = union_all(
        [
            unpivot(history).withColumn("old", F.lit(1)),
            unpivot(recent).withColumn("new", F.lit(1)),
        ]
    )
    bins = (
        values.join(broadcast_if_small(deciles, n_scopes), key_cols)
        .groupBy(
            *key_cols,
            F.size(F.filter("deciles", lambda decile: decile < value)).alias("bin"),
        )
        .agg(F.count("old").alias("old"), F.count("new").alias("new"))
    )
    by_scope = Window.partitionBy(*key_cols)
    by_name = Window.partitionBy("name")
    weighted = bins.withColumn(
        "expected",
        F.col("old") / F.sum("old").over(by_scope) * F.sum("new").over(by_scope),
    )
    totals = weighted.groupBy("name", "bin").agg(
        *(F.sum(name).alias(name) for name in ("old", "new", "expected"))
    )
    # Add a pseudocount of 0.5 to each bin so that empty bins do not make the PSI infinite.
    expected, actual = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(by_name)
        for name in ("expected", "new")
    )
    return (
        totals.withColumn("divergence", (actual - expected) * F.log(actual / expected))
        .groupBy(F.col("name").alias("feature"))
        .agg(
            F.sum("old").alias("n_history"),
            F.sum("new").alias("n_recent"),
            safe_div(
                F.sum(F.col("bin") * (F.col("new") - F.col("expected"))), F.sum("new")
            ).alias("decile_shift"),
            F.sum("divergence").alias("psi"),
        )
        .filter(F.col("n_recent") > 0)
    )


def logistic_coefficients(
    matrix: DataFrame, features: Sequence[str], label: str, penalty: float = 0.005
) -> DataFrame:
    """Return the converged coefficients of a binary up/down logistic regression on standardized features.

    Minimizes the mean logistic loss plus ``penalty`` times the sum of squared weights. The result is empty unless
    both classes are present.
    """
    moves = matrix.filter(F.col(label) != 0)
    schema = "term string, coefficient double"
    if moves.select(label).distinct().count() < 2:
        return create_small_dataframe(matrix.sparkSession, [], schema)
    scaling = Scaling.fit(moves, features)
    inputs = array_to_vector(scaling.standardized())
    estimator = LogisticRegression(
        family="binomial",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-9,
        maxIter=1000,
    )
    model = estimator.fit(
        moves.select(
            inputs.alias("features"), (F.col(label) > 0).cast("double").alias("label")
        )
    )
    weights = dict.fromkeys(features, 0.0) | dict(
        zip(scaling.features, model.coefficients.toArray().tolist())
    )
    return create_small_dataframe(
        matrix.sparkSession, [*weights.items(), ("intercept", model.intercept)], schema
    )
