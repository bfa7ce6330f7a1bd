"""Three-class logistic regression that predicts the direction of the next price move."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models.scaling import Scaling
from tickloom.operators.medians import column_medians
from tickloom.runtime import broadcast_if_small, run_concurrently

# Maps each class label to its probability column.
CLASSES = {-1: "p_down", 0: "p_flat", 1: "p_up"}
SCORES = [*CLASSES.values(), "predicted"]
PENALTY = 0.01
# Market features are heavy-tailed. Clip inputs at this many standard deviations to limit the influence of outliers.
CLIP = 4.0
# An update converges when a Newton step changes every weight by less than this. The remaining error is about its square.
UPDATE_TOLERANCE = 1e-6
# Maximum number of updates solved jointly. With 30 features, each uses about 25 KB of driver memory.
MAX_JOINT_UPDATES = 2048
_MAX_PASSES = 200
# Maximum change in any weight between passes, since the Hessian is only accurate locally.
_MAX_STEP_SIZE = 1.0
_CLASS_PAIRS = list(combinations(range(len(CLASSES)), 2))


@dataclass(frozen=True)
class DirectionModel:
    """Parameters needed for scoring: feature order and scaling, training medians, and one row of weights per class."""

    scaling: Scaling
    fills: dict[str, float]
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> "DirectionModel | None":
        """Fit on a stored or checkpointed table, skipping all-null features. Return None if the table is empty."""
        spark, n_rows = df.sparkSession, df.count()
        if n_rows == 0:
            return None
        scaling, fills = run_concurrently(
            spark,
            lambda: Scaling.fit(df, features),
            lambda: column_medians(df, features, n_rows),
        )
        observed = df.select(
            scaling.standardized(CLIP, fills), (F.col(label) + 1).cast("double")
        )
        # Add one row per class at the feature means so that unseen classes keep a nonzero probability.
        prior = spark.range(0, len(CLASSES), 1, 1).select(
            F.lit([0.0] * len(scaling.features)), "id"
        )
        train_df = (
            observed.union(prior)
            .toDF("inputs", "label")
            .withColumn("features", array_to_vector("inputs"))
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=PENALTY, standardization=False, tol=1e-3
        )
        model = estimator.fit(train_df)
        weights = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        return cls(scaling, fills, weights.tolist(), intercepts.tolist())

    @classmethod
    def from_document(cls, document: dict) -> "DirectionModel":
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(**{**document, "scaling": Scaling(**document["scaling"])})

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities and ``predicted``. This is a plain projection, so it also works on a stream."""
        return self.predict(self.with_inputs(df)).drop("inputs")

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``inputs``, the array of standardized and clipped features, imputing nulls with the training median."""
        return df.withColumn("inputs", self.scaling.standardized(CLIP, self.fills))

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficient matrix, with one row per class and the intercept in the last column."""
        return np.column_stack([self.weights, self.intercepts])

    def predict(self, df: DataFrame) -> DataFrame:
        """Score a DataFrame that already has an ``inputs`` column."""
        return predict_with(df, array_literal(self.coefficients))

    def with_coefficients(self, coefficients: np.ndarray) -> "DirectionModel":
        return replace(
            self,
            weights=coefficients[:, :-1].tolist(),
            intercepts=coefficients[:, -1].tolist(),
        )

    def updated(self, df: DataFrame, label: str, rate: float) -> "DirectionModel":
        """Return the model after a proximal update on labelled rows with ``inputs``. Scans ``df`` several times.

        Minimizes the total regularized loss plus the squared distance from the current coefficients divided by
        ``2 * rate``. In a small batch, each row moves the weights by about ``rate`` times its gradient; a very large
        batch determines them almost entirely. Scaling and fill values are unchanged.
        """
        return self.with_coefficients(
            self.learning_path(df.withColumn("step", F.lit(0)), [0], label, rate)[0]
        )

    def learning_path(
        self, df: DataFrame, steps: Sequence[int], label: str, rate: float
    ) -> np.ndarray:
        """Return the coefficients after each step, as if ``updated`` were applied to each ``step``'s rows in order.

        Each update depends on the previous one, but Newton's method solves them jointly: one Spark pass aggregates each
        step's gradient and Hessian at its current estimate, then a forward sweep corrects all estimates. The number
        of passes therefore depends on how far the weights move, not on the number of steps.
        """
        if len(steps) > MAX_JOINT_UPDATES:
            raise ValueError(
                f"At most {MAX_JOINT_UPDATES} steps can be solved together, not {len(steps)}."
            )
        initial = self.coefficients[None]
        base_path = np.repeat(initial, len(steps), axis=0)
        correction = np.zeros_like(base_path)
        step_size = 1.0
        best_error = np.inf
        for _ in range(_MAX_PASSES):
            path = base_path + step_size * correction
            penalties, gradients, hessians = _loss_sums(df, label, steps, path)
            # Residual of the first-order optimality condition, which is zero for every step at the optimum.
            residuals = (
                np.diff(path, axis=0, prepend=initial) / rate
                + gradients
                + penalties[:, None] * path
            )
            if (error := np.linalg.norm(residuals)) > (
                1 - step_size / 100
            ) * best_error:
                step_size /= 2
                continue
            base_path = path
            best_error = error
            correction = _newton_sweep(residuals, penalties, hessians, rate)
            if (max_change := np.abs(correction).max(initial=0)) < UPDATE_TOLERANCE:
                return base_path + correction
            step_size = min(1.0, _MAX_STEP_SIZE / max_change)
        raise ArithmeticError(
            f"The weights have not settled after {_MAX_PASSES} passes."
        )


def coefficient_table(
    spark: SparkSession, key_col: str, keys: Sequence[int], path: np.ndarray
) -> DataFrame:
    """Build a DataFrame with one row per model in ``path``: its key and its ``coefficients`` as nested arrays."""
    coefficients = pa.array(path.tolist(), pa.list_(pa.list_(pa.float64())))
    return spark.createDataFrame(
        pa.table({key_col: pa.array(keys, pa.int64()), "coefficients": coefficients})
    )


def array_literal(values: np.ndarray) -> Column:
    """Build one nested array literal. Unlike scalar literals, it keeps the generated code identical across models."""
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def predict_with(df: DataFrame, coefficients: Column) -> DataFrame:
    """Add the class probabilities and ``predicted``, the most probable class. Ties go to the lowest label."""

    def compute_logit(class_weights: Column) -> Column:
        products = F.zip_with(
            F.array_append("inputs", 1.0),
            class_weights,
            lambda value, weight: value * weight,
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    prob_cols = list(CLASSES.values())
    max_score = F.greatest(*prob_cols)
    exp_logits = {name: F.exp(F.col(name) - max_score) for name in prob_cols}
    normalizer = sum(exp_logits.values())
    argmax_cases = (
        F.when(F.col(name) == max_score, value) for value, name in CLASSES.items()
    )
    return (
        df.withColumns(
            {
                name: compute_logit(coefficients[index])
                for index, name in enumerate(prob_cols)
            }
        )
        .withColumns({name: exp_logits[name] / normalizer for name in prob_cols})
        .withColumn("predicted", F.coalesce(*argmax_cases).cast("tinyint"))
    )


def _loss_sums(
    df: DataFrame, label: str, steps: Sequence[int], path: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each step's L2 penalty per input, gradient, and Hessian block per class pair at its coefficients."""
    n_inputs = path.shape[-1]
    prob_cols = list(CLASSES.values())
    errors = (
        F.col(name) - (F.col(label) == outcome).cast("double")
        for outcome, name in CLASSES.items()
    )
    pair_weights = (F.col(prob_cols[i]) * F.col(prob_cols[j]) for i, j in _CLASS_PAIRS)
    inputs = F.array_append("inputs", 1.0)
    hessian_factors = F.flatten(
        F.transform(
            F.array(*pair_weights), lambda w: F.transform(inputs, lambda x: w * x)
        )
    )
    sums = np.zeros((len(steps), len(CLASSES) + len(_CLASS_PAIRS) * n_inputs, n_inputs))
    sums_sql = ", ".join(
        f"sum(value * factors[{index}])" for index in range(sums.shape[1])
    )
    coefficients_df = broadcast_if_small(
        coefficient_table(df.sparkSession, "step", steps, path), path.size
    )
    terms = (
        predict_with(
            df.dropna(subset=label).join(coefficients_df, "step"), F.col("coefficients")
        )
        .select(
            "step",
            F.concat(F.array(*errors), hessian_factors).alias("factors"),
            inputs.alias("inputs"),
        )
        .select("step", "factors", F.posexplode("inputs").alias("index", "value"))
        .groupBy("step", "index")
        .agg(F.count("*").alias("n_rows"), F.expr(f"array({sums_sql})").alias("sums"))
        .toArrow()
    )
    step_to_idx = {step: step_idx for step_idx, step in enumerate(steps)}
    step_idx = [step_to_idx[step] for step in terms["step"].to_pylist()]
    input_idx = terms["index"].to_numpy()
    sums[step_idx, :, input_idx] = (
        terms["sums"].combine_chunks().flatten().to_numpy().reshape(-1, sums.shape[1])
    )
    penalties = np.zeros((len(steps), n_inputs))
    penalties[step_idx, :-1] = PENALTY * terms["n_rows"].to_numpy()[:, None]
    return (
        penalties,
        sums[:, : len(CLASSES)],
        sums[:, len(CLASSES) :].reshape(-1, len(_CLASS_PAIRS), n_inputs, n_inputs),
    )


def _newton_sweep(
    residuals: np.ndarray, penalties: np.ndarray, hessians: np.ndarray, rate: float
) -> np.ndarray:
    """Solve for every step's Newton correction by forward substitution. The result is exact for a quadratic loss."""
    identity = np.eye(len(CLASSES))
    contrasts = np.array([identity[i] - identity[j] for i, j in _CLASS_PAIRS])
    corrections = np.empty_like(residuals)
    correction = 0.0
    for step, (residual, penalty, blocks) in enumerate(
        zip(residuals, penalties, hessians)
    ):
        hessian = np.einsum("pa,pb,pij->aibj", contrasts, contrasts, blocks).reshape(
            residual.size, residual.size
        )
        regularized_hessian = hessian + np.diag(
            np.tile(penalty, len(CLASSES)) + 1 / rate
        )
        correction = np.linalg.solve(
            regularized_hessian, correction / rate - residual.ravel()
        )
        corrections[step] = correction.reshape(residual.shape)
    return corrections


def score_with(model: DirectionModel | None, df: DataFrame) -> DataFrame:
    """Score ``df``, or return an empty DataFrame with the scored schema if no model could be trained."""
    if model is not None:
        return model.score(df)
    score_types = {**dict.fromkeys(CLASSES.values(), "double"), "predicted": "tinyint"}
    return df.limit(0).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in score_types.items()}
    )


def evaluation_metrics(label: str) -> list[Column]:
    """Return aggregate expressions for the mean ``log_loss`` and ``accuracy`` of scored rows."""
    true_class_prob = F.coalesce(
        *(F.when(F.col(label) == value, F.col(name)) for value, name in CLASSES.items())
    )
    is_correct = (F.col("predicted") == F.col(label)).cast("double")
    return [
        F.avg(-F.log(true_class_prob)).alias("log_loss"),
        F.avg(is_correct).alias("accuracy"),
    ]
