"""Live direction scores from a stream of frames, using a fixed model or online learning."""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE_MS, SECOND_MS, to_epoch_ms, time_bucket
from tickloom.models.direction import (
    MAX_JOINT_UPDATES,
    DirectionModel,
    coefficient_table,
    predict_with,
)
from tickloom.operators.labels import HORIZON_S, next_minute_labels
from tickloom.operators.series import MINUTE_KEY
from tickloom.plans.training import SCORE_SCHEMA, ModelFolder, scores_table
from tickloom.runtime import (
    broadcast_if_small,
    cached,
    snapshot_with_metrics,
    snapshot,
    run_concurrently,
    union_all,
)
from tickloom.sources.files import read_json, write_json
from tickloom.sources.tables import MinuteSet
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import for_each_batch
from tickloom.streaming.features import feature_rows_table, refresh_feature_rows
from tickloom.streaming.metrics import merge_frames_into_minute_tables

# Time from the start of a minute until its forward label is complete.
LABEL_END_MS = MINUTE_MS + HORIZON_S * SECOND_MS


def stream_direction_scores(
    frames: DataFrame,
    models: ModelFolder,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every live feature row with the saved model, and rescore it whenever a late frame corrects it."""
    model = models.load_for(feature_rows_table(warehouse).read())

    def write_scores(minutes: MinuteSet, rows: DataFrame) -> None:
        scores_table(warehouse).replace(minutes, model.score(rows))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_feature_rows(
            warehouse,
            merge_frames_into_minute_tables(warehouse, batch_df),
            follow=write_scores,
        )

    return for_each_batch(
        frames, process_batch, warehouse.path("_checkpoints/direction_scores"), interval
    )


@dataclass(frozen=True)
class LearnerState:
    """The model, its update count, and the latest receive time seen."""

    model: DirectionModel
    version: int = 0
    clock_ms: int = 0


class OnlineLearner:
    """Scores each new minute and only then trains on it, once stream time has passed its label horizon.

    The model is updated at fixed intervals of receive time. At every multiple of ``step_minutes`` it trains on the
    labels that became available since the previous step, then scores the minutes up to the next. In-order frames
    therefore give the same scores and weights regardless of batch boundaries. Labels that miss their step are used
    as soon as they arrive. The score of a completed minute is a record of what was predicted, so late frames do not
    change it. A backlog is processed in chunks of thousands of steps, a week by default, in a few passes.

    State is saved per batch ID, and table rows carry the ID of the batch that finalized them. A replay starts
    from the previous batch's state and ignores its own rows, so no label is trained on twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        models: ModelFolder,
        rate: float = 0.0002,
        step_minutes: int = 5,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.models = models
        self.rate = rate
        self.step_ms = step_minutes * MINUTE_MS
        self.features = feature_rows_table(warehouse)
        prediction_schema = f"{SCORE_SCHEMA}, model_version int, batch_id bigint"
        self.predictions = warehouse.minute_table("online_scores", prediction_schema)
        self.lessons = warehouse.minute_table(
            "learnt_labels", "direction tinyint, batch_id bigint"
        )

    def read(self) -> DataFrame:
        """Return every score with its model version and, once used for training, the true ``direction``."""
        return (
            self.predictions.read()
            .join(self.lessons.read(), MINUTE_KEY, "left")
            .drop("batch_id")
        )

    def state_after(self, batch_id: int) -> LearnerState:
        """Load the state saved after a batch, or initialize it from the trained model if ``batch_id`` is negative."""
        if batch_id >= 0:
            document = read_json(self.spark, self._state_path(batch_id))
            return LearnerState(
                **{**document, "model": DirectionModel.from_document(document["model"])}
            )
        model = self.models.load_for(self.features.read())
        if self.models.manifest().horizon_seconds != HORIZON_S:
            raise ValueError(
                f"Online learning needs a model with a horizon of {HORIZON_S} seconds."
            )
        return LearnerState(model)

    def absorb(self, frames: DataFrame, batch_id: int) -> None:
        state = self.state_after(batch_id - 1)
        clock_ms = max(
            state.clock_ms,
            frames.agg(F.max(to_epoch_ms(F.col("recv_ts")))).first()[0] or 0,
        )
        changed = merge_frames_into_minute_tables(self.warehouse, frames)
        refresh_feature_rows(self.warehouse, changed)
        due_minutes = self._due(changed, state.clock_ms)

        is_finalized = F.col("batch_id") < batch_id
        final_scores = self.predictions.at(due_minutes).filter(is_finalized)
        used_labels = self.lessons.at(due_minutes).filter(is_finalized)
        labels = self._due_labels(due_minutes, state.clock_ms, clock_ms).join(
            used_labels, MINUTE_KEY, "left_anti"
        )
        inputs = state.model.with_inputs(self.features.at(due_minutes)).select(
            *MINUTE_KEY, "mid", "inputs"
        )
        time_metrics = F.collect_set("step_ms"), F.collect_set("bucket_ms")
        rows, (steps_ms, minutes_ms) = snapshot_with_metrics(
            inputs.join(labels, MINUTE_KEY, "left"), *time_metrics
        )
        scores, state = self._score_then_learn(
            rows, sorted(steps_ms), minutes_ms, state
        )

        batch_id_col = F.lit(batch_id).cast("bigint")
        is_complete = F.col("bucket_ms") + MINUTE_MS <= clock_ms
        scores = scores.join(final_scores, MINUTE_KEY, "left_anti").withColumn(
            "batch_id", F.when(is_complete, batch_id_col)
        )
        run_concurrently(
            self.spark,
            lambda: self.predictions.replace(
                due_minutes, union_all([final_scores, scores])
            ),
            lambda: self.lessons.upsert(
                rows.dropna(subset="direction").withColumn("batch_id", batch_id_col)
            ),
        )
        write_json(
            self.spark,
            self._state_path(batch_id),
            asdict(replace(state, clock_ms=clock_ms)),
        )

    def _due(self, changed: MinuteSet, prev_clock_ms: int) -> MinuteSet:
        """Return the minutes with new inputs or a new label, and those whose training step was still pending."""
        start_ms = prev_clock_ms // self.step_ms * self.step_ms - LABEL_END_MS
        pending = self.features.between(start_ms, prev_clock_ms).filter(
            F.col("bucket_ms") >= start_ms
        )
        return MinuteSet.of(pending, changed.members, changed.shifted(-1))

    def _due_labels(
        self, minutes: MinuteSet, prev_clock_ms: int, clock_ms: int
    ) -> DataFrame:
        """Return the labels due for training by ``clock_ms``, with ``step_ms``, the time of their training step."""
        closes = self.warehouse.minute_table("spreads").at(
            MinuteSet.of(minutes.members, minutes.shifted(1))
        )
        step_ms = (
            time_bucket(F.col("bucket_ms") + LABEL_END_MS, self.step_ms) + self.step_ms
        )
        labels = next_minute_labels(closes).filter(step_ms <= clock_ms)
        return labels.select(
            *MINUTE_KEY,
            "direction",
            F.greatest(step_ms, F.lit(prev_clock_ms)).alias("step_ms"),
        )

    def _score_then_learn(
        self,
        rows: DataFrame,
        steps_ms: list[int],
        minutes_ms: list[int],
        state: LearnerState,
    ) -> tuple[DataFrame, LearnerState]:
        """Run the training steps in order, and score each minute with the model version in effect at its start."""
        coefficients, new_state = self._take_steps(rows, steps_ms, state)
        versions = state.version + np.searchsorted(steps_ms, minutes_ms, "right")
        schedule = pa.table(
            {
                "bucket_ms": pa.array(minutes_ms, pa.int64()),
                "model_version": versions.astype(np.int32),
            }
        )
        versioned = rows.join(
            broadcast_if_small(self.spark.createDataFrame(schedule), len(schedule)),
            "bucket_ms",
        )
        coefficients = broadcast_if_small(
            coefficients, (len(steps_ms) + 1) * state.model.coefficients.size
        )
        return (
            predict_with(
                versioned.join(coefficients, "model_version"), F.col("coefficients")
            ),
            new_state,
        )

    def _take_steps(
        self, rows: DataFrame, steps_ms: list[int], state: LearnerState
    ) -> tuple[DataFrame, LearnerState]:
        """Return ``model_version, coefficients`` before training and after each step, along with the final state."""
        model = state.model
        versions = range(state.version, state.version + len(steps_ms) + 1)
        coef_dfs = [
            coefficient_table(
                self.spark, "model_version", versions[:1], model.coefficients[None]
            )
        ]
        training_df = rows.select(
            F.col("step_ms").alias("step"), "inputs", "direction"
        ).dropna(subset="step")
        # Sort by step so that each chunk's filter can skip the cached blocks of the other chunks.
        with cached(training_df.sortWithinPartitions("step")) as training_df:
            for offset in range(0, len(steps_ms), MAX_JOINT_UPDATES):
                chunk = slice(offset, offset + MAX_JOINT_UPDATES)
                steps = steps_ms[chunk]
                chunk_df = training_df.filter(
                    F.col("step").between(steps[0], steps[-1])
                )
                history = model.learning_path(chunk_df, steps, "direction", self.rate)
                coef_dfs.append(
                    snapshot(
                        coefficient_table(
                            self.spark, "model_version", versions[1:][chunk], history
                        )
                    )
                )
                model = model.with_coefficients(history[-1])
        return union_all(coef_dfs), replace(state, model=model, version=versions[-1])

    def _state_path(self, batch_id: int) -> str:
        return self.warehouse.path(f"online_model/{batch_id:08}.json")


def stream_online_learning(
    frames: DataFrame, learner: OnlineLearner, interval: str | None = None
) -> StreamingQuery:
    """Run the online learner on a stream of frames."""
    return for_each_batch(
        frames,
        learner.absorb,
        learner.warehouse.path("_checkpoints/online_learning"),
        interval,
    )
