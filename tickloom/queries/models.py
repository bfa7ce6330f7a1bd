"""Queries for training models on the staged feeds and scoring raw frames."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK_TICKER, METRIC_FEEDS, TICKER, TRADE
from tickloom.models import backtest, evaluation, regimes, volatility
from tickloom.operators.features import FEATURES, MARKET_FEATURES, PRICE_LEVELS
from tickloom.operators.labels import BUCKET_END, HORIZON_S, label_name
from tickloom.operators.minutes import close_returns
from tickloom.plans import training
from tickloom.plans.features import build_features, observed_features
from tickloom.plans.load import stage_frames
from tickloom.plans.training import ModelFolder, scores_table
from tickloom.runtime import map_concurrently, new_run_folder, run_concurrently
from tickloom.sources.dataset import Dataset
from tickloom.sources.export import Manifest
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import scoring


def _forward_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(Dataset(spark, data_dir), anchor=BUCKET_END)


def _staged_frames(spark: SparkSession, data_dir: str) -> Dataset:
    staging = Dataset(spark, new_run_folder(spark, "staging"))
    stage_frames(Dataset(spark, data_dir).frames(), staging, METRIC_FEEDS)
    return staging


def _train_on_history(spark: SparkSession, data_dir: str) -> ModelFolder:
    matrix = _forward_matrix(spark, data_dir)
    model_folder = ModelFolder(spark, new_run_folder(spark, "model"))
    model_folder.fit(matrix, Manifest.of(matrix, HORIZON_S))
    return model_folder


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility per symbol and minute, with jump flags."""
    return volatility.ewma_volatility(
        close_returns(Dataset(spark, data_dir).ticks(TICKER))
    )


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next minute's volatility."""
    return volatility.fit_garch(close_returns(Dataset(spark, data_dir).ticks(TICKER)))


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol-minute to one of four liquidity regimes."""
    data = Dataset(spark, data_dir)
    return regimes.with_regime(
        regimes.liquidity_measures(data.ticks(TRADE), data.ticks(BOOK_TICKER))
    )


def feature_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 30 features and rank them by correlation with the forward direction."""
    return evaluation.rank_features(
        _forward_matrix(spark, data_dir), FEATURES, label_name()
    )


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized binary (up/down) logistic regression and return each feature's coefficient."""
    return evaluation.logistic_coefficients(
        _forward_matrix(spark, data_dir), FEATURES, label_name()
    )


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the direction model on the first 70% of minutes, save it and score the holdout set."""
    matrix = _forward_matrix(spark, data_dir)
    model_folder = ModelFolder(spark, new_run_folder(spark, "model"))
    return training.train_direction_model(
        matrix, Manifest.of(matrix, HORIZON_S), model_folder
    )


def backtest_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holdout predictions at the quoted bid and ask, reporting cumulative PnL and drawdown per symbol."""
    return backtest.backtest(
        train_direction_model(spark, data_dir),
        Dataset(spark, data_dir).ticks(BOOK_TICKER),
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the direction model's loss and accuracy over four folds, each trained only on earlier data."""
    return evaluation.walk_forward(
        _forward_matrix(spark, data_dir), FEATURES, label_name()
    )


def score_new_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the staged history, then score per-minute features from the raw frames with the saved model."""
    model_folder, matrix = run_concurrently(
        spark,
        lambda: _train_on_history(spark, data_dir),
        lambda: build_features(_staged_frames(spark, data_dir)),
    )
    scores = scores_table(Warehouse.for_one_run(spark))
    if model_folder.has_model():
        training.score_matrix(matrix, model_folder, scores)
    return scores.read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each market feature's distribution drift between the staged history and the raw frames."""
    loaders = [
        lambda: Dataset(spark, data_dir),
        lambda: _staged_frames(spark, data_dir),
    ]
    history, recent = map_concurrently(
        spark, lambda loader: observed_features(loader()), loaders
    )
    # A short period differs from a long one in times of day and has more imputed leading rows. Neither is drift.
    return evaluation.feature_drift(history, recent, MARKET_FEATURES, PRICE_LEVELS)


def stream_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the staged history, then score live feature rows from the frame stream."""
    model_folder = _train_on_history(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    if model_folder.has_model():
        scoring.stream_direction_scores(
            Dataset(spark, data_dir).frame_stream(), model_folder, warehouse
        ).awaitTermination()
    return scores_table(warehouse).read()


def stream_update_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the staged history, then score each minute of the frame stream and update the model with its label."""
    model_folder = _train_on_history(spark, data_dir)
    learner = scoring.OnlineLearner(Warehouse.for_one_run(spark), model_folder)
    if model_folder.has_model():
        scoring.stream_online_learning(
            Dataset(spark, data_dir).frame_stream(), learner
        ).awaitTermination()
    return learner.read()
