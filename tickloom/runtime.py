"""Spark session setup and execution helpers shared by all jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import remove_own

Item = TypeVar("Item")
Result = TypeVar("Result")

# Only narrow key tables are broadcast, so this limit keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after each stage, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Let Spark delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch needs more than the default 100 generated classes, which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each sort and aggregation first zeroes a memory page (up to 64 MB by default), even for tasks with few rows.
    "spark.buffer.pageSize": "4m",
    # The JVM does not JIT-compile methods above this size, so have Spark split its generated code beyond it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Only the DataSource V2 Parquet reader can push counts down to file footers, and only session config can select it.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_folder_lock = threading.Lock()
_temporary: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_snapshots", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's recommended settings, which do not affect results."""
    return (
        SparkSession.builder.appName("tickloom")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def footer_count_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config plus Parquet footer count pushdown, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FOOTER_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            folder = tempfile.mkdtemp(prefix="tickloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for the outputs of a one-off run."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def snapshot(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    snapshot_df = df.checkpoint()
    if (tracked_snapshots := _temporary.get()) is not None:
        tracked_snapshots.append(snapshot_df)
    return snapshot_df


def snapshot_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Return a ``snapshot`` and the values of small aggregates observed in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    snapshot_df = snapshot(
        df.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        )
    )
    return snapshot_df, list(map(observation.get.get, names))


@contextmanager
def temporary_snapshots() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track snapshots created in this context and delete their checkpoint files on exit.

    Yields a function that excludes a snapshot from cleanup and transfers it to the enclosing context, if any.
    """
    parent_snapshots = _temporary.get()
    tracked_snapshots = []

    def retain_snapshot(snapshot_df: DataFrame) -> DataFrame:
        tracked_snapshots.remove(snapshot_df)
        if parent_snapshots is not None:
            parent_snapshots.append(snapshot_df)
        return snapshot_df

    token = _temporary.set(tracked_snapshots)
    try:
        yield retain_snapshot
    finally:
        _temporary.reset(token)
        for snapshot_df in tracked_snapshots:
            remove_own(
                snapshot_df.sparkSession,
                snapshot_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, materializing it first so concurrent readers do not each compute it."""
    df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within ``MAX_BROADCAST_ROWS``; leave larger inputs to a shuffle join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame`` on a list, this starts no Python workers."""
    row_type = f"struct<{schema}>"
    literals = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*literals).cast(f"array<{row_type}>"))
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    All jobs finish before the first failure is raised, so a retry never overlaps with an active writer.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
