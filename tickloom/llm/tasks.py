"""Run NumPy kernels on the executors, over slices of Arrow batches whose size in bytes is bounded."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.ragged import row_offsets, find_runs
from tickloom.runtime import new_run_folder
from tickloom.sources.files import write_bytes

Columns = Mapping[str, np.ndarray | pa.Array | Sequence] | pa.RecordBatch

# Keep chunks small: a kernel's intermediate arrays use tens of times as much memory as its input.
CHUNK_BYTES = 2 * 1024**2
BATCH_BYTES = 8 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], payload_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``payload_col`` totals less than ``max_bytes``, excluding each slice's last row."""
    for batch in batches:
        byte_offsets = row_offsets(pc.binary_length(batch[payload_col]).to_numpy())[:-1]
        for start, size in zip(*find_runs(byte_offsets // max_bytes)):
            yield batch.slice(start, size)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields columns keyed by name."""
    prepare_executors(rows.sparkSession)
    build_batch = _make_batch_builder(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_shared_allocator()
        return map(build_batch, kernel(batches))

    return rows.mapInArrow(apply_kernel, schema)


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply the kernel to each chunk of the DataFrame, as produced by ``iter_chunks``."""
    return map_batches(
        rows,
        lambda batches: map(kernel, iter_chunks(batches, payload_col, max_bytes)),
        schema,
    )


def map_group_batches(
    rows: DataFrame,
    key: Sequence[str],
    kernel: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Stream each group of rows through the kernel."""
    prepare_executors(rows.sparkSession)
    build_batch = _make_batch_builder(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_shared_allocator()
        yield build_batch(kernel(batches))

    return rows.groupBy(*key).applyInArrow(apply_kernel, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply the kernel to each group as a single batch. The caller must ensure that group sizes are bounded."""
    return map_group_batches(
        rows, key, lambda batches: kernel(pa.concat_batches(list(batches))), schema
    )


def extended_schema(rows: DataFrame, extra_fields: str) -> str:
    """Return the DataFrame's DDL schema with ``extra_fields`` appended, for kernels that add columns."""
    return ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in rows.dtypes), extra_fields]
    )


def prepare_executors(spark: SparkSession) -> None:
    """Distribute the package to the executors, and limit the Arrow batch size unless it is already configured.

    The JVM and the Python worker each hold several copies of a batch, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package as a zip file so that executors can import the kernels without having it installed."""
    package_dir = Path(__file__).parents[1]
    # If the package was imported from an archive, the executors already have that archive.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_run_folder(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _use_shared_allocator() -> None:
    """Use the system allocator so that Arrow and NumPy reuse each other's freed memory, reducing peak worker memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)
