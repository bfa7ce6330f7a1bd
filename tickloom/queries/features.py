"""Queries for the feature matrix and for individual feature groups before imputation."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK_TICKER, DEPTH, TRADE
from tickloom.operators import features
from tickloom.operators.features import merge_features, with_rolling
from tickloom.operators.labels import BUCKET_END, horizon_mid
from tickloom.operators.minutes import book_imbalance, minute_trades
from tickloom.operators.series import MINUTE_KEY
from tickloom.plans.end_to_end import Project, run_stages
from tickloom.plans.features import export_features
from tickloom.runtime import new_run_folder
from tickloom.sources.dataset import Dataset


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the matrix of 30 imputed features with the default label."""
    return export_features(
        Dataset(spark, data_dir), new_run_folder(spark, "export")
    ).matrix()


def build_forward_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the feature matrix with the label horizon anchored at the end of each minute."""
    return export_features(
        Dataset(spark, data_dir), new_run_folder(spark, "export"), anchor=BUCKET_END
    ).matrix()


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature matrix and return its manifest, with one row per column."""
    return (
        export_features(Dataset(spark, data_dir), new_run_folder(spark, "export"))
        .manifest()
        .as_table(spark)
    )


def frames_to_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw frames to export and return the feature matrix."""
    project = Project(spark, new_run_folder(spark, "project"))
    run_stages(project, Dataset(spark, data_dir).frames_path)
    return project.export.matrix()


def _build_labelled_minutes(data: Dataset, **tables: DataFrame) -> DataFrame:
    return merge_features(horizon_mid(data.ticks(BOOK_TICKER)), **tables)


def spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative spread, its change and the spread's rolling z-score."""
    features_df = with_rolling(
        _build_labelled_minutes(Dataset(spark, data_dir)), features.spread_features
    )
    return features_df.select(
        *MINUTE_KEY, "spread", "spread_bp", "d_spread_bp", "spread_z_30"
    )


def top_of_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing quote's sizes, staleness, size imbalance and microprice premium."""
    feature_exprs = features.top_of_book_features()
    return (
        _build_labelled_minutes(Dataset(spark, data_dir))
        .withColumns(feature_exprs)
        .select(*MINUTE_KEY, "bid_qty", "ask_qty", *feature_exprs)
    )


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mid-price log returns at three lags and realized volatility over two windows."""
    features_df = with_rolling(
        _build_labelled_minutes(Dataset(spark, data_dir)), features.return_features
    )
    return features_df.select(
        *MINUTE_KEY, "mid", "ret_1m", "ret_2m", "ret_5m", "rv_3m", "rv_10m"
    )


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker imbalance, taker volume and the premium of traded prices over the mid price."""
    data = Dataset(spark, data_dir)
    feature_exprs = features.trade_features()
    return (
        _build_labelled_minutes(data, trades=minute_trades(data.ticks(TRADE)))
        .withColumns(feature_exprs)
        .select(*MINUTE_KEY, *feature_exprs)
    )


def volume_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling z-scores of traded volume and taker volume."""
    data = Dataset(spark, data_dir)
    features_df = with_rolling(
        _build_labelled_minutes(data, trades=minute_trades(data.ticks(TRADE))),
        features.volume_zscores,
    )
    taker_volume = features.taker_qty_tot().alias("taker_qty_tot")
    return features_df.select(
        *MINUTE_KEY, "qty_sum", taker_volume, "qty_sum_z_30", "taker_qty_z_30"
    )


def imbalance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth imbalance, its change and its rolling z-score."""
    data = Dataset(spark, data_dir)
    features_df = with_rolling(
        _build_labelled_minutes(data, depth=book_imbalance(data.ticks(DEPTH))),
        features.imbalance_features,
    )
    return features_df.select(*MINUTE_KEY, "imb", "d_imb_1m", "imb_z_30")
