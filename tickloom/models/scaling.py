"""Standardization of model inputs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import double_sql
from tickloom.operators.medians import stack_columns


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations (0 for constants) in feature order, excluding all-null features."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        value = F.col("value")
        stddev_agg = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
            0.0
        )
        moments = (
            stack_columns(df, features)
            .filter(value.isNotNull())
            .groupBy("name")
            .agg(F.avg(value), stddev_agg)
        )
        stats = {name: (mean, stddev) for name, mean, stddev in moments.collect()}
        observed = [name for name in features if name in stats]
        return cls(
            observed,
            [stats[name][0] for name in observed],
            [stats[name][1] for name in observed],
        )

    def standardized(
        self, clip: float = math.inf, fills: Mapping[str, float] | None = None
    ) -> Column:
        """Return an array of feature z-scores clipped to ``[-clip, clip]``. Constant features map to 0.

        Nulls are imputed with the feature's fill value, or with its mean if none is given.
        """
        z_scores = []
        for name, mean, stddev in zip(self.features, self.means, self.deviations):
            imputed = f"coalesce({name}, {double_sql((fills or {}).get(name, mean))})"
            z_score = (
                f"({imputed} - {double_sql(mean)}) / {double_sql(stddev)}"
                if stddev > 0
                else "0"
            )
            z_scores.append(
                f"least(greatest({z_score}, {double_sql(-clip)}), {double_sql(clip)})"
            )
        return F.expr(f"array({', '.join(z_scores)})")
