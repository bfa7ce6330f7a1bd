"""Validate fitted models and approximate results against brute-force references or held-out data."""

import itertools
import math
import random
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import minute, quote, table, ticks
from tests.compare import assert_rows, run_sql
from tickloom.feeds import BOOK_TICKER
from tickloom.models import evaluation, regimes, volatility
from tickloom.models.backtest import backtest
from tickloom.models.direction import DirectionModel, evaluation_metrics
from tickloom.models.scaling import Scaling
from tickloom.operators.features import FEATURES, MARKET_FEATURES, PRICE_LEVELS
from tickloom.plans.features import build_features, observed_features
from tickloom.plans.training import ModelFolder, train_direction_model
from tickloom.queries import models as queries
from tickloom.queries.definitions import build_definition_sql
from tickloom.runtime import map_concurrently
from tickloom.sources.dataset import Dataset
from tickloom.sources.export import Manifest

LABEL = "direction_next_30s"
RETURNS_SCHEMA = "symbol string, bucket_ms bigint, ret double"
MATRIX_SCHEMA = f"symbol string, bucket_ms bigint, signal double, noise double, constant double, absent double, {LABEL} tinyint"
FEATURE_NAMES = ["signal", "noise", "constant", "absent"]


def generate_feature_rows(n_rows, sign=1):
    rng = random.Random(7)
    signals = [rng.gauss(0, 1) for _ in range(n_rows)]
    labels = [
        max(-1, min(1, round(sign * signal + rng.gauss(0, 0.5)))) for signal in signals
    ]
    return [
        ("AAA", minute(7 * i), signals[i], rng.random(), 0.1, None, labels[i])
        for i in range(n_rows)
    ]


@pytest.fixture(scope="module")
def history(spark, data_root):
    return build_features(Dataset(spark, f"{data_root}/sf0.1"), anchor="bucket_end")


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_ewma_matches_recursive_formula(spark, decay):
    rng = random.Random(8)
    minutes = [*range(3000), 9000, *range(20_000, 20_050)]
    returns = [0.0, 0.0] + [
        rng.gauss(0, 1e-3) * rng.choice([1] * 30 + [20]) for _ in minutes[2:]
    ]
    expected, variance = [], returns[0] ** 2
    for t, ret in zip(minutes, returns):
        is_jump = variance > 0 and abs(ret) > 4 * math.sqrt(variance)
        variance = decay * variance + (1 - decay) * ret**2
        expected.append(("AAA", minute(t), ret, math.sqrt(variance), is_jump))
    assert_rows(
        volatility.ewma_volatility(
            table(spark, RETURNS_SCHEMA, [row[:3] for row in expected]), decay
        ),
        expected,
    )


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(np.square(returns))
    loss = 0.0
    for ret in returns:
        loss += math.log(variance / long_run_variance) + ret**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return loss / len(returns), math.sqrt(variance)


def test_garch_fit_beats_coarse_grid_search_on_multi_day_series(spark):
    rng = random.Random(9)
    returns = []
    variance = 1e-6
    for _ in range(400):
        returns.append(rng.gauss(0, math.sqrt(variance)))
        variance = 5e-8 + 0.2 * returns[-1] ** 2 + 0.75 * variance
    minutes = sorted(rng.sample(range(40_000), len(returns)))
    rows = [("AAA", minute(t), ret) for t, ret in zip(minutes, returns)]
    rows += [("short", minute(t), 0.01) for t in range(4)] + [
        ("flat", minute(t), 0.0) for t in range(9)
    ]
    (fit,) = volatility.fit_garch(table(spark, RETURNS_SCHEMA, rows)).collect()

    grid = [
        (a / 20, b / 20)
        for a, b in itertools.product(range(20), repeat=2)
        if a + b < 20
    ]
    assert fit.loss < min(reference_garch(returns, *params)[0] for params in grid)
    assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
    assert (fit.loss, fit.next_vol) == pytest.approx(
        reference_garch(returns, fit.alpha, fit.beta), rel=1e-9
    )
    assert (fit.n_returns, fit.long_run_vol) == pytest.approx(
        (400, math.sqrt(np.mean(np.square(returns))))
    )


def test_regime_clusters_are_compact_and_ordered_by_spread(spark, data_root):
    result = queries.liquidity_regimes(spark, f"{data_root}/sf0.01").toPandas()
    points = np.log1p(result[regimes.MEASURES].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.regime == regime].mean(axis=0) for regime in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.regime).mean() >= 0.95
    assert distances[result.index, result.regime].sum() <= 0.55 * (points**2).sum()
    assert result.groupby("regime").spread_bp.mean().is_monotonic_increasing


@pytest.mark.parametrize(
    "spreads", [[], [2.0] * 5, [9.0, 1.0, 9.0], [1.0] * 3000 + [1.001, 1.002, 500.0]]
)
def test_low_cardinality_input_gets_one_regime_per_distinct_point(spark, spreads):
    rows = [(spread, 3, 0) for spread in spreads]
    measures_df = table(
        spark, "spread_bp double, n_quotes bigint, n_trades bigint", rows
    )
    actual_df = (
        regimes.with_regime(measures_df).select("regime", "spread_bp").distinct()
    )
    assert_rows(actual_df, enumerate(sorted(set(spreads))))


def test_logistic_coefficients_match_newtons_method(history):
    non_flat = history.where(F.col(LABEL) != 0).toPandas()
    x = non_flat[list(FEATURES)].to_numpy(float)
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))])
    ridge = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(len(FEATURES) + 1)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (p - (non_flat[LABEL].to_numpy() > 0)) / len(x) + ridge @ weights
        )
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)
    actual = dict(evaluation.logistic_coefficients(history, FEATURES, LABEL).collect())
    assert actual == pytest.approx(
        dict(zip([*FEATURES, "intercept"], weights)), abs=2e-4
    )


def test_logistic_coefficients_require_both_classes_and_ignore_constant_or_null_features(
    spark,
):
    features_df = table(spark, MATRIX_SCHEMA, generate_feature_rows(60))
    actual = dict(
        evaluation.logistic_coefficients(features_df, FEATURE_NAMES, LABEL).collect()
    )
    assert actual["signal"] > 1 and actual["constant"] == actual["absent"] == 0
    assert (
        evaluation.logistic_coefficients(
            features_df.where(F.col(LABEL) >= 0), FEATURE_NAMES, LABEL
        ).count()
        == 0
    )


def test_uninformative_features_rank_last(spark):
    ranking_df = evaluation.rank_features(
        table(spark, MATRIX_SCHEMA, generate_feature_rows(60)), FEATURE_NAMES, LABEL
    )
    assert_rows(
        ranking_df.select(
            "signal_rank", "feature", "n_values", F.col("correlation").isNull()
        ),
        [
            (1, "signal", 60, False),
            (2, "noise", 60, False),
            (3, "absent", 0, True),
            (4, "constant", 60, True),
        ],
    )


def test_model_beats_class_prior_baseline_on_time_based_holdout(
    spark, history, tmp_path
):
    scores = train_direction_model(
        history, Manifest.of(history, 30), ModelFolder(spark, str(tmp_path))
    ).toPandas()
    labels = history.select("bucket_ms", LABEL).toPandas()
    minutes = sorted(set(labels.bucket_ms))
    assert set(scores.bucket_ms) == set(minutes[len(minutes) * 7 // 10 :])
    priors = labels[labels.bucket_ms < scores.bucket_ms.min()][LABEL].value_counts(
        normalize=True
    )
    probabilities = scores[["p_down", "p_flat", "p_up"]].to_numpy()
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) - 1 == scores.predicted).all()
    assert (
        -np.log(probabilities[scores.index, scores[LABEL] + 1]).mean()
        < -np.log(priors[scores[LABEL]]).mean()
    )


def test_new_frame_scores_correlate_with_future_price_direction(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    join_keys = ["symbol", "bucket_ms"]
    expected = (
        run_sql(data_dir, build_definition_sql("frame_feature_matrix"))
        .select(*join_keys, "mid")
        .fetchall()
    )
    labels = run_sql(data_dir, build_definition_sql("frame_forward_labels")).df()
    scorers = [
        queries.score_new_frames,
        queries.stream_direction_scores,
        queries.stream_update_direction_model,
    ]
    for scores_df in map_concurrently(
        spark, lambda query: query(spark, data_dir), scorers
    ):
        assert_rows(scores_df.select(*join_keys, "mid"), expected)
        outcomes = (
            scores_df.select(*join_keys, "p_up", "p_down")
            .toPandas()
            .merge(labels, on=join_keys)
        )
        assert (outcomes.p_up - outcomes.p_down).corr(outcomes.direction) > 0.1


def test_walk_forward_beats_baseline_with_enough_training_data(history):
    folds = evaluation.walk_forward(history, FEATURES, LABEL).toPandas()
    assert list(folds.fold) == [1, 2, 3, 4]
    assert list(folds.n_train + folds.n_test) == [*folds.n_train[1:], history.count()]
    large_folds = folds[folds.n_train >= 5000]
    assert large_folds.log_loss.mean() < large_folds.baseline_log_loss.mean()


def test_walk_forward_skips_empty_folds(spark):
    folds_df = evaluation.walk_forward(
        table(
            spark, MATRIX_SCHEMA, [(*row[:-1], 1) for row in generate_feature_rows(3)]
        ),
        FEATURE_NAMES,
        LABEL,
    )
    assert_rows(
        folds_df.drop("log_loss"),
        [
            (1, minute(7), 1, 1, -math.log(2 / 4), 1),
            (3, minute(14), 2, 1, -math.log(3 / 5), 1),
        ],
    )


def test_saved_model_ignores_test_labels_and_validates_feature_schema(spark, tmp_path):
    rows = generate_feature_rows(50)
    features_df = table(spark, MATRIX_SCHEMA, rows)
    flipped_df = table(
        spark, MATRIX_SCHEMA, rows[:35] + generate_feature_rows(50, sign=-1)[35:]
    )
    model_folder = ModelFolder(spark, f"{tmp_path}/model")
    scores_df = train_direction_model(
        features_df, Manifest.of(features_df, 30), model_folder
    ).drop(LABEL)
    flipped_folder = ModelFolder(spark, f"{tmp_path}/other")
    assert_rows(
        scores_df,
        train_direction_model(flipped_df, Manifest.of(flipped_df, 30), flipped_folder),
    )

    model = model_folder.load_for(features_df)
    assert_rows(
        scores_df, model.score(features_df.where(F.col("bucket_ms") >= minute(7 * 35)))
    )
    assert model.scaling.features == FEATURE_NAMES[:3]
    median = float(np.median([row[2] for row in rows[:35]]))
    null_df, median_df = (
        features_df.withColumn("signal", F.lit(value).cast("double"))
        for value in (None, median)
    )
    assert_rows(model.score(null_df).drop("signal"), model.score(median_df))
    with pytest.raises(
        ValueError, match="signal is int64, expected float64; noise is missing"
    ):
        model_folder.load_for(features_df.drop("noise").withColumn("signal", F.lit(1)))


def test_empty_training_set_produces_no_scores_or_model(spark, tmp_path):
    features_df = table(spark, MATRIX_SCHEMA, generate_feature_rows(1))
    model_folder = ModelFolder(spark, str(tmp_path))
    assert (
        train_direction_model(
            features_df, Manifest.of(features_df, 30), model_folder
        ).count()
        == 0
    )
    assert not model_folder.has_model()


def test_online_update_reduces_loss_after_concept_drift(spark):
    model = DirectionModel.fit(
        table(spark, MATRIX_SCHEMA, generate_feature_rows(200)), FEATURE_NAMES, LABEL
    )
    flipped_df = table(spark, MATRIX_SCHEMA, generate_feature_rows(200, sign=-1))
    updated = model.updated(model.with_inputs(flipped_df), LABEL, rate=1.0)
    old_loss, new_loss = (
        m.score(flipped_df).agg(*evaluation_metrics(LABEL)).first().log_loss
        for m in (model, updated)
    )
    assert new_loss < old_loss
    assert replace(updated, weights=model.weights, intercepts=model.intercepts) == model


@pytest.mark.parametrize("copies", [1, 200])
def test_online_update_balances_sample_count_against_prior_weights(spark, copies):
    rows, rate = generate_feature_rows(200), 0.0002
    model = DirectionModel(
        Scaling(["signal"], [0.0], [1.0]), {}, [[1.0], [0.0], [-1.0]], [0.0] * 3
    )
    x = np.array([(row[2], 1) for row in rows])
    y = np.eye(3)[[row[-1] + 1 for row in rows]]
    prior_strength = 1 / (rate * len(rows) * copies)
    optimum = model.coefficients
    for _ in range(3000):
        exp_logits = np.exp(x @ optimum.T)
        gradient = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y).T @ x / len(
            x
        ) + [0.01, 0] * optimum
        optimum = optimum - (
            gradient + prior_strength * (optimum - model.coefficients)
        ) / (1 + prior_strength)

    repeated_df = table(spark, MATRIX_SCHEMA, rows).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), copies))
    )
    updated = model.updated(model.with_inputs(repeated_df), LABEL, rate)
    assert updated.coefficients == pytest.approx(optimum, abs=0.01)
    assert (updated.weights[2][0] > 0) == (copies > 1)


def plain_update(start, rows, rate):
    """Compute one reference update by gradient descent for a model that uses only the signal feature."""
    x = np.array([(row[2], 1) for row in rows]).reshape(-1, 2)
    y = np.eye(3)[[row[-1] + 1 for row in rows]]
    optimum = start
    for _ in range(300):
        exp_logits = np.exp(x @ optimum.T)
        gradient = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y).T @ x + [
            0.01 * len(x),
            0,
        ] * optimum
        optimum = optimum - (gradient + (optimum - start) / rate) / (
            (x * x).sum() + 1 / rate
        )
    return optimum


def test_learning_path_matches_sequential_updates_with_bounded_job_count(spark):
    model = DirectionModel(
        Scaling(["signal"], [0.0], [1.0]), {}, [[1.0], [0.0], [-1.0]], [0.0] * 3
    )
    rows = generate_feature_rows(600) + generate_feature_rows(600, sign=-1)
    rate = 0.05
    n_jobs = {}
    # Every tenth step has no labels.
    batches = {
        step: rows[3 * step : 3 * step + 3] if step % 10 else [] for step in range(400)
    }
    training_data = [(*row, step) for step, batch in batches.items() for row in batch]
    training_data = model.with_inputs(
        table(spark, f"{MATRIX_SCHEMA}, step bigint", training_data)
    )
    update = partial(plain_update, rate=rate)
    expected = list(
        itertools.accumulate(batches.values(), update, initial=model.coefficients)
    )
    for n_steps in (10, 400):
        first_job_id = spark._jsc.sc().dagScheduler().nextJobId()
        path = model.learning_path(training_data, range(n_steps), LABEL, rate)
        n_jobs[n_steps] = spark._jsc.sc().dagScheduler().nextJobId() - first_job_id
        assert path == pytest.approx(np.array(expected[1 : n_steps + 1]), abs=1e-8)
    assert n_jobs[400] <= 3 * n_jobs[10] < 100


def test_drift_detects_tripled_values_but_not_sampling_noise(spark, data_root):
    observed_df = observed_features(Dataset(spark, f"{data_root}/sf0.1"))
    baseline_df, recent_df = (
        observed_df.where((F.pmod(F.hash("bucket_ms"), F.lit(5)) == 0) == flag)
        for flag in (False, True)
    )
    tripled = {name: 3 * F.col(name) for name in ("spread", "qty_sum", "taker_qty_tot")}
    drift = evaluation.feature_drift(
        baseline_df, recent_df.withColumns(tripled), MARKET_FEATURES, PRICE_LEVELS
    ).collect()
    assert len(drift) == 26 and not any(
        row.feature.startswith(("hour_", "min_")) for row in drift
    )
    for row in drift:
        assert (
            row.psi > 0.25 and row.decile_shift > 1
            if row.feature in tripled
            else row.psi < 0.1
        ), row


def test_drift_uses_per_symbol_deciles(spark):
    def make_df(**by_symbol):
        return table(
            spark,
            "symbol string, x double",
            [(name, float(x)) for name, xs in by_symbol.items() for x in xs],
        )

    baseline_df = make_df(A=range(10), B=range(1000, 1010), idle=[7] * 50)
    actual_df = evaluation.feature_drift(
        baseline_df, make_df(A=[9] * 10, B=range(1000, 1010), new=[3]), ["x"]
    )
    psi = 9 * (1.5 - 2.5) / 25 * math.log(1.5 / 2.5) + (11.5 - 2.5) / 25 * math.log(
        11.5 / 2.5
    )
    assert_rows(actual_df, [("x", 70, 20, 2.25, psi)])


@pytest.mark.parametrize("unblocked_rows", [0, 100])
def test_backtest_deducts_spread_and_accumulates_equity_across_days(
    spark, monkeypatch, unblocked_rows
):
    monkeypatch.setattr("tickloom.operators.series.MAX_UNBLOCKED_ROWS", unblocked_rows)
    # Fields: minute, position, exit bid, exit ask, gross, net, equity, drawdown. All entries are at bid 99 / ask 101.
    cases = [
        (0, 1, 100.0, 102.0, 100, -100, -100, 100),
        (5, -1, 94.0, 96.0, 500, 300, 200, 0),
        (3000, 0, 50.0, 52.0, 0, 0, 200, 0),
        (9000, -1, 102.0, 100.0, -100, -100, 100, 100),
    ]
    entries = [quote(t, t * 60_000 + 59_999) for t, *_ in cases]
    exits = [
        quote(t + 1, t * 60_000 + 90_000, bid, ask) for t, _, bid, ask, *_ in cases
    ]
    post_exit_quotes = [quote(t + 2, t * 60_000 + 90_001, 1.0, 2.0) for t, *_ in cases]
    schema = "symbol string, bucket_ms bigint, p_down double, p_flat double, p_up double, predicted tinyint"
    scores_df = table(
        spark,
        schema,
        [("AAA", minute(t), 0.2, 0.3, 0.5, position) for t, position, *_ in cases],
    )
    expected = [
        ("AAA", minute(t), 0.2, 0.3, 0.5, position, 99, 101, *rest)
        for t, position, *rest in cases
    ]
    assert_rows(
        backtest(
            scores_df, ticks(spark, BOOK_TICKER, entries + exits + post_exit_quotes)
        ),
        expected,
    )
