"""End-to-end pipeline from raw frames to the feature export, in five stages under one root directory.

Each stage is idempotent and reads only the previous stage's output, so an interrupted run can be
recovered by rerunning it.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom.feeds import BOOK_TICKER
from tickloom.operators.labels import BUCKET_START, HORIZON_S
from tickloom.plans.features import export_features
from tickloom.plans.load import load_feeds, stage_logs, staged_batches
from tickloom.plans.metrics import build_metrics, refresh_late_data
from tickloom.plans.training import ModelFolder
from tickloom.runtime import temporary_snapshots
from tickloom.sources.dataset import Dataset
from tickloom.sources.export import FeatureExport
from tickloom.sources.files import exists
from tickloom.sources.frames import read_frames
from tickloom.sources.landing import read_landing_csv
from tickloom.sources.ledger import LogOffsetStore
from tickloom.sources.partitions import GRACE_PERIOD_S
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import capture_frames, is_captured

STAGES = ("capture", "stage", "load", "metrics", "features")


@dataclass(frozen=True)
class Project:
    """Directory layout under a root: ``landing``, ``staging``, ``tables``, ``export``, ``model`` and ``live``."""

    spark: SparkSession
    root: str
    grace_s: float = GRACE_PERIOD_S

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging(self) -> Dataset:
        return Dataset(self.spark, f"{self.root}/staging")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/tables", self.grace_s)

    @property
    def export(self) -> FeatureExport:
        return FeatureExport(self.spark, f"{self.root}/export")

    @property
    def models(self) -> ModelFolder:
        return ModelFolder(self.spark, f"{self.root}/model")

    def live(self, job: str) -> Warehouse:
        """Return the dedicated warehouse for a streaming job."""
        return Warehouse(self.spark, f"{self.root}/live/{job}", self.grace_s)


def run_stages(
    project: Project,
    frames_path: str | None = None,
    stages: Collection[str] = STAGES,
    frame_format: str = "parquet",
    horizon_s: int = HORIZON_S,
    anchor: str = BUCKET_START,
    landing: str | None = None,
) -> None:
    """Run the selected stages (all by default) in pipeline order.

    Only ``capture`` requires ``frames_path``. ``landing`` overrides the project's CSV log directory.
    ``stage``, ``load`` and ``metrics`` run incrementally when all three are selected; otherwise each reprocesses
    its full input.
    """
    landing = landing or project.landing
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {list(STAGES)}."
        )
    if "capture" in stages:
        if frames_path is None:
            raise ValueError("The capture stage needs a path to read frames from.")
        frames = read_frames(project.spark, frames_path, frame_format, streaming=True)
        capture_frames(frames, landing).awaitTermination()
    if {"stage", "load", "metrics"} <= set(stages):
        ingest_new_logs(project, landing)
    else:
        if "stage" in stages:
            stage_logs(read_landing_csv(project.spark, landing), project.staging)
        if "load" in stages:
            load_feeds(staged_batches(project.staging), project.warehouse)
        if "metrics" in stages:
            _require_table(project.warehouse, BOOK_TICKER.name, "load")
            build_metrics(project.warehouse)
    if "features" in stages:
        _require_table(project.warehouse, "spreads", "metrics")
        export_features(project.warehouse, project.export.folder, horizon_s, anchor)


def ingest_new_logs(project: Project, landing: str) -> None:
    """Incrementally stage and load new, complete log lines, then refresh the minute tables.

    Offsets are committed last, so a rerun after a failure reprocesses the same lines.
    """
    warehouse = project.warehouse
    offset_store = LogOffsetStore(warehouse, landing, "run")
    with temporary_snapshots():
        backlog = offset_store.backlog()
        if not (backlog.n_files or is_captured(project.spark, landing)):
            raise FileNotFoundError(f"There are no CSV logs in {landing}.")
        batch = offset_store.read(backlog)
        is_initial_load = warehouse.minute_table("features_minute").is_new()
        if batch or is_initial_load:
            stage_logs(
                batch.records, project.staging, captured=not backlog.n_plain_bytes
            )
        if is_initial_load:
            load_feeds(staged_batches(project.staging), warehouse)
            build_metrics(warehouse)
        elif batch:
            refresh_late_data(staged_batches(project.staging), warehouse)
        offset_store.advance(batch)


def _require_table(warehouse: Warehouse, table: str, stage: str) -> None:
    """Raise if the table is missing. It would read as empty, so a mistyped root would produce an empty export."""
    if not exists(warehouse.spark, warehouse.path(table)):
        raise FileNotFoundError(
            f"{warehouse.path(table)} is missing; run the {stage} stage first."
        )
