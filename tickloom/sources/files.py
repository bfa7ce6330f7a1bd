"""File system utilities, JSON metadata I/O and file streams for any storage that Spark can access."""

import json
import posixpath
import re
import secrets
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing, suppress
from functools import cache, reduce
from typing import Any, TypeVar
from urllib.parse import quote, unquote

from pyarrow import ArrowException, fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limits the work and cached data per micro-batch when a stream starts with a large backlog.
MAX_BATCH_BYTES = 16 * 1024**3
# Included in data file names to distinguish this process's output from that of other runs.
RUN_ID = secrets.token_hex(6)

# These threads are I/O-bound: they only wait on file system or catalog calls.
_io_executor = ThreadPoolExecutor(32)


@cache
def _get_jvm_member(jvm: Any, name: str) -> Any:
    return reduce(getattr, name.split("."), jvm)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, array: Any) -> Any:
    return _get_jvm_member(spark._jvm, "scala.Predef.genericWrapArray")(
        array
    ).toIndexedSeq()


def _java_array_to_strings(spark: SparkSession, array: Any) -> list[str]:
    """Convert a Java array to a list of strings, avoiding per-element Py4J calls."""
    joined = _to_scala_seq(spark, array).mkString("\0")
    return joined.split("\0") if joined else []


def _statuses_to_paths(spark: SparkSession, statuses: Any) -> list[str]:
    return _java_array_to_strings(
        spark,
        _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.FileUtil.stat2Paths")(
            statuses
        ),
    )


def map_io_concurrently(
    func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a file system or catalog call for each item concurrently. All calls finish before any error is raised."""
    if len(items) < 2:
        return list(map(func, items))
    futures = [_io_executor.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        map(
            posixpath.basename,
            _statuses_to_paths(spark, file_system.listStatus(hadoop_path)),
        )
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, directory: str, *patterns: str) -> list[str]:
    """Expand glob patterns in parallel and return the sorted paths, relative to the directory."""

    def expand_pattern(pattern: str) -> list[str]:
        file_system, hadoop_path = _locate(spark, f"{escape_glob(directory)}/{pattern}")
        statuses = file_system.globStatus(hadoop_path)
        matches = () if statuses is None else _statuses_to_paths(spark, statuses)
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        ]

    return sorted(
        path
        for matches in map_io_concurrently(expand_pattern, patterns)
        for path in matches
    )


def _read_file_listing(
    spark: SparkSession,
    directory: str,
    search_paths: Collection[str],
    name_pattern: str,
) -> DataFrame:
    """List files recursively, skipping hidden ones. Spark uses the executors when there are many directories."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(
        [escape_glob(posixpath.join(directory, path)) for path in search_paths],
        ignoreMissingFiles=True,
    )


def _build_prefix_pattern(spark: SparkSession, directory: str) -> str:
    """Build a regex that matches the directory prefix in the URI of any file under it."""
    file_system, hadoop_path = _locate(spark, directory)
    return f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{file_system.makeQualified(hadoop_path).depth()}}}/"


def relative_path(
    spark: SparkSession, directory: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Convert a file URI column to a ``path`` column relative to the directory."""
    encoded_path = F.regexp_replace(
        uri_column, _build_prefix_pattern(spark, directory), ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("path")


def find_files(
    spark: SparkSession,
    directory: str,
    search_paths: Collection[str],
    name_pattern: str,
) -> list[str]:
    """Search the given subpaths of a directory recursively and return the relative paths of matching files."""
    prefix_pattern = _build_prefix_pattern(spark, directory)
    uris = _java_array_to_strings(
        spark,
        _read_file_listing(
            spark, directory, search_paths, name_pattern
        )._jdf.inputFiles(),
    )
    return sorted(unquote(re.sub(prefix_pattern, "", uri)) for uri in uris)


def list_file_metadata(
    spark: SparkSession,
    directory: str,
    search_paths: Collection[str],
    name_pattern: str,
) -> DataFrame:
    """Look up ``path, size, modified_ms`` of matching files on the executors, without collecting paths to Python."""
    listing = _read_file_listing(spark, directory, search_paths, name_pattern)
    # The scan skips empty files, so recover them from inputFiles().
    uris = _to_scala_seq(spark, listing._jdf.inputFiles())
    string_encoder = _get_jvm_member(
        spark._jvm, "org.apache.spark.sql.Encoders.STRING"
    )()
    input_files = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    metadata = listing.select(
        relative_path(spark, directory),
        "length",
        F.unix_millis("modificationTime").alias("time"),
    )
    metadata = metadata.union(
        input_files.select(relative_path(spark, directory, "value"), F.lit(0), F.lit(0))
    )
    return metadata.groupBy("path").agg(
        F.max("length").alias("size"), F.max("time").alias("modified_ms")
    )


def get_arrow_filesystem(
    spark: SparkSession, directory: str
) -> fs.SubTreeFileSystem | None:
    """Return a PyArrow file system rooted at the directory for Python tasks, or None if PyArrow cannot open it."""
    try:
        file_system, root = fs.FileSystem.from_uri(
            quote(qualify_path(spark, directory), safe=":/@")
        )
        is_directory = file_system.get_file_info(root).type == fs.FileType.Directory
    except (ArrowException, OSError):
        return None
    return fs.SubTreeFileSystem(root, file_system) if is_directory else None


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _locate(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def add_parquet(spark: SparkSession, directory: str, writer: DataFrameWriter) -> None:
    """Append Parquet files to a directory using the cluster's configured output committer."""
    options = {
        "mapreduce.output.basename": f"part-{RUN_ID}",
        # Reusing an attempt ID would also commit task output left behind by a killed job.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    writer.mode("append").options(**options).parquet(directory)


def is_written_by_current_run(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory is non-empty and contains only files written by ``add_parquet`` in this run."""
    names = list_names(spark, directory)
    return bool(names) and all(name.startswith(f"part-{RUN_ID}-") for name in names)


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only for uniquely named paths created by the current run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _locate(spark, path)
    output_stream = file_system.create(hadoop_path, True)
    try:
        output_stream.write(content)
    finally:
        output_stream.close()


def read_bytes(spark: SparkSession, path: str, start: int, n_bytes: int) -> bytes:
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as input_stream:
        input_stream.seek(start)
        return bytes(input_stream.readNBytes(n_bytes))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _locate(spark, path)
    input_stream = file_system.open(hadoop_path)
    try:
        return json.loads(input_stream.readAllBytes())
    finally:
        input_stream.close()


def write_json_version(spark: SparkSession, directory: str, document: dict) -> None:
    """Write the next version of a JSON document. Earlier versions are retained in case the write is interrupted."""
    versions = (
        int(name.removesuffix(".json")) for name in list_names(spark, directory)
    )
    write_json(spark, f"{directory}/{max(versions, default=-1) + 1:09}.json", document)


def iter_json_versions(spark: SparkSession, directory: str) -> Iterator[dict]:
    """Yield the versions of a JSON document, latest first, skipping partially written files."""
    for name in reversed(list_names(spark, directory)):
        with suppress(json.JSONDecodeError):
            yield read_json(spark, f"{directory}/{name}")


def read_latest_json(spark: SparkSession, directory: str) -> dict:
    return next(iter_json_versions(spark, directory), {})


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    Files are read regardless of age, so the stream keeps track of every path it has processed.
    """
    file_system, hadoop_path = _locate(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        directory, name = posixpath.split(path)
        path = posixpath.join(directory, "{" + name + "}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # By default, Spark silently skips files more than a week older than the newest one.
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**rate_limit, maxFileAge="10000000d")
        .load(path)
    )
