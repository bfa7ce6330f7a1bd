"""Incremental reads of append-only text files, resuming from a saved byte offset and line count.

A line is complete once it ends in a line feed. Bytes after a file's last line feed are left for a later read, even if
they end mid-character. New bytes are split into blocks so that multiple tasks can read a large file in parallel.
"""

import codecs
import io
import math
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.runtime import broadcast_if_small, snapshot_with_metrics
from tickloom.sources.files import (
    get_arrow_filesystem,
    map_io_concurrently,
    escape_glob,
    read_bytes,
    relative_path,
)

BLOCK_BYTES = 4 * 1024**2
_BLOCKS_PER_TASK, _ENDINGS_PER_TASK = 16, 256
# Long enough to cover the receive timestamp at the end of a log line.
TAIL_FINGERPRINT_BYTES = 32
# When falling back to Spark's text reader, each block holds up to 2**_LINE_BITS lines.
_LINE_BITS = 15


def read_tails(
    folder: str, files_df: DataFrame, n_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Read each file from offset ``from_bytes``, which follows ``from_lines`` complete lines, up to ``size``.

    ``files_df`` has those columns for each relative ``path``, and ``n_bytes`` estimates the total bytes to read.
    Returns the complete lines as ``path, line_no, line_text``, without line terminators, and per-file progress:
    ``new_lines``, ``new_bytes`` and the trailing bytes as ``ending``. Data appended meanwhile is left for a later call.
    """
    filesystem = get_arrow_filesystem(files_df.sparkSession, folder)
    text = F.col("content").cast("string")
    blocks = (
        _seek_blocks(filesystem, files_df, n_bytes)
        if filesystem
        else _scan_blocks(folder, files_df)
    )
    size = F.octet_length(text)
    block_stats = {
        "n_lines": size - F.octet_length(F.replace(text, F.lit("\n"))),
        "n_bytes": size - F.octet_length(F.substring_index(text, "\n", -1)),
    }
    blocks, (n_blocks,) = snapshot_with_metrics(
        blocks.withColumns(block_stats), F.count("*")
    )

    cum_lines = F.sum("n_lines").over(Window.partitionBy("path").orderBy("start"))
    offsets = blocks.select(
        "path",
        "start",
        (F.col("from_lines") + cum_lines - F.col("n_lines") + 1).alias("first_line"),
    )
    numbered_blocks = blocks.join(
        broadcast_if_small(offsets, n_blocks or 0), ["path", "start"]
    )
    complete_lines = F.slice(F.split(text, "\r?\n"), 1, F.col("n_lines"))
    lines = numbered_blocks.select(
        "path", "first_line", F.posexplode(complete_lines).alias("place", "line_text")
    )
    fingerprint = F.substring(
        F.left("content", "n_bytes"), -TAIL_FINGERPRINT_BYTES, TAIL_FINGERPRINT_BYTES
    )
    totals = F.sum("n_lines").alias("new_lines"), F.sum("n_bytes").alias("new_bytes")
    progress_df = blocks.filter("n_lines > 0").select(
        "path", "start", "n_lines", "n_bytes", fingerprint.alias("ending")
    )
    progress_df = progress_df.groupBy("path").agg(
        *totals, F.max_by("ending", "start").alias("ending")
    )
    return (
        lines.selectExpr("path", "first_line + place AS line_no", "line_text"),
        progress_df,
    )


def find_replaced_files(folder: str, candidates: DataFrame, n_files: int) -> DataFrame:
    """Return the ``path`` of each replaced file, detected by its first ``n_bytes`` no longer ending in ``ending``.

    Tasks read only the fingerprint bytes. If they cannot open the file system, driver threads read them instead.
    """
    spark = candidates.sparkSession
    candidates = candidates.select("path", "n_bytes", "ending")
    filesystem = get_arrow_filesystem(spark, folder)

    def find_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_bytes, fingerprint in zip(*batch.to_pydict().values()):
                with filesystem.open_input_file(path) as file:
                    if (
                        file.size() < n_bytes
                        or file.read_at(len(fingerprint), n_bytes - len(fingerprint))
                        != fingerprint
                    ):
                        yield pa.record_batch({"path": [path]})

    def is_replaced(log: Row) -> bool:
        return (
            read_bytes(
                spark,
                f"{folder}/{log.path}",
                log.n_bytes - len(log.ending),
                len(log.ending),
            )
            != log.ending
        )

    if filesystem:
        return _repartition_reads(
            candidates, n_files, _ENDINGS_PER_TASK, "path"
        ).mapInArrow(find_mismatches, "path string")
    logs = candidates.collect()
    paths = [log.path for log in compress(logs, map_io_concurrently(is_replaced, logs))]
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def _repartition_reads(
    reads: DataFrame, n_reads: int, reads_per_task: int, *keys: str
) -> DataFrame:
    """Repartition reads across all cores, adding tasks if each would otherwise exceed ``reads_per_task``."""
    n_cores = reads.sparkSession.sparkContext.defaultParallelism
    return reads.repartition(
        max(n_reads // reads_per_task, min(n_reads, n_cores), 1), *keys
    )


def _seek_blocks(
    filesystem: fs.FileSystem, files_df: DataFrame, n_bytes: int
) -> DataFrame:
    """Seek to each byte range and read the lines that start in it, without rereading previously consumed bytes."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, from_lines, start, end, is_first, size in zip(
                *batch.to_pydict().values()
            ):
                with io.BufferedReader(filesystem.open_input_file(path)) as file:
                    file.seek(start if is_first else start - 1)
                    if not is_first:
                        file.readline(end - file.tell())
                    content = file.read(max(end - file.tell(), 0))
                    if content and not content.endswith(b"\n"):
                        content += file.readline(size - end)
                block = {
                    "path": path,
                    "from_lines": from_lines,
                    "start": start,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([block])

    start = F.col("start")
    from_bytes = F.col("from_bytes")
    ranges = files_df.withColumn(
        "start",
        F.explode(F.sequence(from_bytes, F.col("size") - 1, F.lit(BLOCK_BYTES))),
    )
    end = F.least(start + BLOCK_BYTES, "size").alias("end")
    ranges = ranges.select(
        "path",
        "from_lines",
        start,
        end,
        (start == from_bytes).alias("is_first"),
        "size",
    )
    repartitioned_df = _repartition_reads(
        ranges, math.ceil(n_bytes / BLOCK_BYTES), _BLOCKS_PER_TASK, "path", "start"
    )
    return repartitioned_df.mapInArrow(
        read_blocks, "path string, from_lines bigint, start bigint, content binary"
    )


def _scan_blocks(folder: str, files_df: DataFrame) -> DataFrame:
    """Read blocks like ``_seek_blocks``, as a fallback for file systems that only Spark can open.

    Spark's text reader cannot seek to an offset, so earlier lines are also scanned, but only their lengths are kept.
    """
    spark = files_df.sparkSession
    paths = [row.path for row in files_df.select("path").collect()]
    # The reader silently strips the byte order mark (BOM), which would shift every offset.
    headers = map_io_concurrently(
        lambda path: read_bytes(spark, f"{folder}/{path}", 0, len(codecs.BOM_UTF8)),
        paths,
    )
    has_bom = F.col("path").isin(
        [path for path, header in zip(paths, headers) if header == codecs.BOM_UTF8]
    )

    lines = spark.read.text(
        [escape_glob(f"{folder}/{path}") for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    row_id = F.monotonically_increasing_id().alias("place")
    split_fields = ["file_block_start", "file_block_length"]
    lines = lines.select(
        relative_path(spark, folder),
        *(f"_metadata.{name}" for name in split_fields),
        row_id,
        "value",
    )
    lines = lines.join(broadcast_if_small(files_df, len(paths)), "path")
    may_be_new = F.col("file_block_start") + F.col("file_block_length") >= F.col(
        "from_bytes"
    )
    candidates = F.collect_list(
        F.when(
            may_be_new, F.struct("place", F.concat("value", F.lit("\n")).alias("line"))
        )
    )
    blocks = lines.groupBy(
        *files_df.columns,
        "file_block_start",
        F.shiftright("place", _LINE_BITS).alias("run"),
    ).agg(
        F.sum(F.octet_length("value") + 1).alias("length"),
        F.concat_ws("", F.sort_array(candidates).line).cast("binary").alias("content"),
    )
    file_window = Window.partitionBy("path").orderBy("file_block_start", "run")
    bom = F.when(
        has_bom & (F.row_number().over(file_window) == 1), codecs.BOM_UTF8
    ).otherwise(b"")
    blocks = blocks.withColumns(
        {"content": F.concat(bom, "content"), "length": F.length(bom) + F.col("length")}
    )
    blocks = blocks.withColumn(
        "start", F.sum("length").over(file_window) - F.col("length")
    )
    low, high = (
        F.least(F.greatest(F.col(bound) - F.col("start"), F.lit(0)), "length").cast(
            "int"
        )
        for bound in ("from_bytes", "size")
    )
    content = F.substr("content", low + 1, high - low).alias("content")
    return blocks.filter(low < high).select("path", "from_lines", "start", content)
