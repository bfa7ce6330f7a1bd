"""Reassembly of deliveries (rows sharing a ``batch_no``) that are split across micro-batches."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import temporary_snapshots, union_all
from tickloom.sources import files


@dataclass(frozen=True)
class _BufferState:
    """The last processed micro-batch ID, the output batch count, and the buffered delivery's number and directories."""

    batch_id: int = -1
    n_lots: int = 0
    batch_no: int | None = None
    parts: Sequence[str] = ()


@dataclass(frozen=True)
class DeliveryBuffer:
    """Emits only complete deliveries, so that a job's result does not depend on micro-batch size.

    Rows with the highest ``batch_no`` so far are buffered in ``folder`` until a higher number or ``flush`` marks their
    delivery complete. ``handle`` receives each output batch of complete deliveries with a sequential ID starting at 0.
    After a restart it may receive the last output batch again, with the same ID.
    """

    spark: SparkSession
    folder: str
    handle: Callable[[DataFrame, int], None]

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping replays. Rows with a null ``batch_no`` are added to the latest delivery."""
        old_state = new_state = self._state()
        if batch_id <= old_state.batch_id:
            return
        min_batch_no, max_batch_no = batch_df.agg(
            F.min("batch_no"), F.greatest(F.max("batch_no"), F.lit(old_state.batch_no))
        ).first()
        if max_batch_no != old_state.batch_no and (
            old_state.parts or min_batch_no < max_batch_no
        ):
            is_complete = (F.col("batch_no") < max_batch_no).eqNullSafe(True)
            new_state = self._hand_on(old_state, batch_df.filter(is_complete))
            batch_df = batch_df.filter(~is_complete)
        part = f"waiting-{batch_id}-{secrets.token_hex(4)}"
        files.add_parquet(self.spark, f"{self.folder}/{part}", batch_df.write)
        self._save(
            old_state,
            replace(
                new_state,
                batch_id=batch_id,
                batch_no=max_batch_no,
                parts=[*new_state.parts, part],
            ),
        )

    def flush(self) -> None:
        """Emit the buffered delivery. Call this only when the stream is stopped and that delivery is complete."""
        if (state := self._state()).parts:
            with temporary_snapshots():
                self._save(state, self._hand_on(state))

    def _state(self) -> _BufferState:
        return _BufferState(
            **files.read_latest_json(self.spark, f"{self.folder}/_states")
        )

    def _hand_on(self, state: _BufferState, *extra_dfs: DataFrame) -> _BufferState:
        paths = [files.escape_glob(f"{self.folder}/{part}") for part in state.parts]
        buffered_dfs = [self.spark.read.parquet(*paths)] if paths else []
        self.handle(union_all([*buffered_dfs, *extra_dfs]), state.n_lots)
        return replace(state, n_lots=state.n_lots + 1, parts=())

    def _save(self, old_state: _BufferState, new_state: _BufferState) -> None:
        """Save the state, then delete the parts written by this run that are no longer buffered."""
        files.write_json_version(
            self.spark, f"{self.folder}/_states", asdict(new_state)
        )
        for part_path in (
            f"{self.folder}/{part}"
            for part in set(old_state.parts) - set(new_state.parts)
        ):
            if files.is_written_by_current_run(self.spark, part_path):
                files.remove_own(self.spark, part_path)
