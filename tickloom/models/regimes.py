"""Liquidity regimes: k-means clusters of symbol-minutes by spread, quoting and trading activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import spread_bp
from tickloom.models.scaling import Scaling
from tickloom.operators.minutes import minute_trades, spreads
from tickloom.operators.series import MINUTE_KEY
from tickloom.runtime import map_concurrently, snapshot

MEASURES = ["spread_bp", "n_quotes", "n_trades"]


def liquidity_measures(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the closing spread, quote count and trade count for each minute whose closing quote is uncrossed."""
    return (
        spreads(quotes)
        .filter(F.col("mid").isNotNull())
        .join(minute_trades(trades), MINUTE_KEY, "left")
        .select(
            *MINUTE_KEY,
            spread_bp(F.col("spread"), F.col("mid")).alias("spread_bp"),
            "n_quotes",
            "n_trades",
        )
        .fillna({"n_trades": 0})
    )


def with_regime(
    measures: DataFrame, n_regimes: int = 4, n_starts: int = 3
) -> DataFrame:
    """Add ``regime``, numbered from 0 by ascending mean spread.

    The measures are log-transformed and standardized before clustering. K-means can converge to a poor local
    minimum, so it runs with several seeds and the model with the lowest training cost is used.
    """
    minutes = snapshot(
        measures.withColumns({f"log_{name}": F.log1p(name) for name in MEASURES})
    )
    scaling = Scaling.fit(minutes, [f"log_{name}" for name in MEASURES])
    if not any(scaling.deviations):
        return minutes.select(*measures.columns, F.lit(0).alias("regime"))
    features_df = minutes.withColumn(
        "features", array_to_vector(scaling.standardized())
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_regimes, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ).fit(features_df)

    models = map_concurrently(measures.sparkSession, fit_kmeans, range(n_starts))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_spreads = (
        clustered.groupBy("cluster")
        .agg(F.avg("spread_bp").alias("mean_spread"))
        .collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(
            cluster_spreads, key=lambda row: (row.mean_spread, row.cluster)
        )
    ]
    regime = F.array_position(F.lit(cluster_order), F.col("cluster")) - 1
    return clustered.select(*measures.columns, regime.cast("int").alias("regime"))
