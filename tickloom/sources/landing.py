"""Read and write the nine append-only CSV landing logs: one per feed, with depth split by side.

A landing directory contains captured logs (``<log>/day=<date>/batch=<name>/`` partitions written by the capture job),
plain logs (files named exactly ``<log>.csv``, at any depth, that an external collector appends to), or both. Both are
read into *records* with ``log_name``, ``line_text`` and ``fields`` (the line's values as strings). Fields map to a
feed's columns by position.

Once capture reaches a later day, each earlier day gets a *completion marker* containing a batch name. Late-arriving
rows are still written to their own day partition, which then gets a new marker. A reader that has processed a day at
its current marker does not need to list it again.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds import DEPTH, FEEDS, SIDES, Feed
from tickloom.functions.clock import SECOND_MS
from tickloom.functions.values import parse_sql
from tickloom.runtime import (
    broadcast_if_small,
    snapshot_with_metrics,
    create_small_dataframe,
    snapshot,
    union_all,
)
from tickloom.sources import files
from tickloom.sources.partitions import partition_day_sql

LOG_FEEDS = {log: feed for feed in FEEDS for log in feed.logs}

# RFC 4180 quoting, with text preserved verbatim.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because each output file is read back by a single task.
MAX_FILE_LINES = 1_000_000

_LOG_NAME_GLOB = "{" + ",".join(LOG_FEEDS) + "}"
_PLAIN_FILE_PATTERN = rf"(?:^|/)({'|'.join(LOG_FEEDS)})\.csv$"
_CAPTURED_FILE_PATTERN = (
    rf"^({'|'.join(LOG_FEEDS)})/(?:day=[^/]+/)?batch=[^/]+/part-[^/]+$"
)
_RECORD_SCHEMA = "path string, line_no bigint, log_name string, line_text string, fields array<string>"
_LOG_SIDES = dict(zip(DEPTH.logs, SIDES))
# Matches a comma and one field: an optional quoted part (possibly unclosed in a truncated line), then unquoted text.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def write_landing_csv(rows: DataFrame, landing: str, log: str, batch: str) -> None:
    """Write a named batch of feed rows to one log. Rewriting a batch overwrites it, so replays are idempotent."""
    if log in _LOG_SIDES:
        rows = rows.filter(F.col("side") == _LOG_SIDES[log])
    boolean_columns = {
        name: F.expr(f"elt(int({name}) + 1, 'False', 'True')")
        for name, dtype in rows.dtypes
        if dtype == "boolean"
    }
    partition_columns = {
        "day": F.expr(partition_day_sql(f"recv_unix * {SECOND_MS}")),
        "batch": F.lit(batch),
    }
    formatted_rows = rows.withColumns(
        {
            **boolean_columns,
            "recv_unix": F.col("recv_unix").cast("decimal(18, 3)"),
            **partition_columns,
        }
    )
    writer = (
        formatted_rows.write.partitionBy("day", "batch")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_LINES).csv(
        f"{landing}/{log}"
    )


def mark_closed_days_complete(
    spark: SparkSession, landing: str, batch: str, days: Collection[str]
) -> None:
    """After writing a batch to ``days``, mark every changed or unmarked day as complete, except the latest day."""
    previous_markers = files.read_latest_json(spark, f"{landing}/_seals")
    pending_markers = previous_markers | dict.fromkeys(days)
    latest_day = max(pending_markers, default=None)
    markers = {
        day: None if day == latest_day else marker or batch
        for day, marker in pending_markers.items()
    }
    if markers != previous_markers:
        files.write_json_version(spark, f"{landing}/_seals", markers)


def read_completion_markers(spark: SparkSession, landing: str) -> dict[str, str]:
    """Return the completion marker for each completed day."""
    return {
        day: marker
        for day, marker in files.read_latest_json(spark, f"{landing}/_seals").items()
        if marker
    }


def is_plain_log() -> Column:
    """Return a predicate that is true when ``path`` is a plain log file rather than a captured one."""
    return F.col("path").rlike(_PLAIN_FILE_PATTERN)


def find_logs(spark: SparkSession, landing: str, day: str | None = None) -> list[str]:
    """Return the relative paths of all log files, or only those captured for ``day`` (e.g. ``2024-01-31``)."""
    search_paths = (
        files.glob(spark, landing, f"{_LOG_NAME_GLOB}/day={day}")
        if day
        else _list_search_paths(spark, landing)
    )
    csv_paths = files.find_files(spark, landing, search_paths, "*.csv")
    return [
        path
        for path in csv_paths
        if re.search(f"{_PLAIN_FILE_PATTERN}|{_CAPTURED_FILE_PATTERN}", path)
    ]


def list_log_metadata(
    spark: SparkSession, landing: str, skipped_days: Collection[str] = ()
) -> DataFrame:
    """Return each log file's relative ``path``, ``size`` and ``modified_ms``, pruning ``skipped_days`` partitions."""
    metadata = files.list_file_metadata(
        spark, landing, _list_search_paths(spark, landing, skipped_days), "*.csv"
    )
    return metadata.filter(is_plain_log() | F.col("path").rlike(_CAPTURED_FILE_PATTERN))


def _list_search_paths(
    spark: SparkSession, landing: str, skipped_days: Collection[str] = ()
) -> list[str]:
    if not skipped_days:
        return [""] if files.exists(spark, landing) else []
    skipped_partitions = {
        f"{log}/day={day}" for log in LOG_FEEDS for day in skipped_days
    }
    entries = files.glob(spark, landing, "[!_.]*", f"{_LOG_NAME_GLOB}/[!_.]*")
    return [
        entry
        for entry in entries
        if entry not in LOG_FEEDS and entry not in skipped_partitions
    ]


def read_landing_csv(
    spark: SparkSession, landing: str, log_paths: Collection[str] | None = None
) -> DataFrame:
    """Read records, each with its relative ``path``, from the given ``find_logs`` paths or from all logs by default.

    The header line of each file is skipped. Records from plain files also have a ``line_no``. Files are read in full;
    use ``tickloom.sources.ledger`` to read growing files incrementally.
    """
    if log_paths is None and not (log_paths := find_logs(spark, landing)):
        raise FileNotFoundError(f"There are no CSV logs in {landing}.")
    path_column = files.relative_path(spark, landing)
    paths_by_log = defaultdict(list)
    for log_path in log_paths:
        captured_match = re.match(_CAPTURED_FILE_PATTERN, log_path)
        paths_by_log[captured_match and captured_match[1]].append(
            files.escape_glob(f"{landing}/{log_path}")
        )
    dfs = [
        (
            _read_captured_logs(spark, paths, path_column, log)
            if log
            else _read_plain_logs(spark, paths, path_column)
        )
        for log, paths in paths_by_log.items()
    ]
    return union_all([create_small_dataframe(spark, [], _RECORD_SCHEMA).limit(0), *dfs])


def _read_captured_logs(
    spark: SparkSession, paths: list[str], path_column: Column, log: str
) -> DataFrame:
    """Read captured logs. Committed batches are never partially written, so multiline quoted values are safe."""
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in LOG_FEEDS[log].columns)
    )
    rows = reader.options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True).csv(
        paths
    )
    line = F.to_csv(F.struct("*"), {"escape": '"'})
    return rows.select(
        path_column,
        F.lit(log).alias("log_name"),
        line.alias("line_text"),
        F.array("*").alias("fields"),
    )


def _read_plain_logs(
    spark: SparkSession, paths: list[str], path_column: Column
) -> DataFrame:
    """Read plain logs line by line, so that files are splittable and an unclosed quote corrupts only one line.

    A line's number is its position within its split plus the line counts of the file's preceding splits.
    """
    split_keys = ["path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("place")
    lines = spark.read.text(paths, recursiveFileLookup=True)
    lines = snapshot(
        lines.select(
            path_column,
            "_metadata.file_block_start",
            row_id,
            F.col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last")
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("file_block_start")
    ) - F.col("last")
    splits, (n_splits,) = snapshot_with_metrics(
        splits.select(*split_keys, line_offset.alias("shift")), F.count("*")
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return parse_plain_lines(
        lines.join(broadcast_if_small(splits, n_splits), split_keys).select(
            "path", line_no, "line_text"
        )
    )


def parse_plain_lines(lines: DataFrame) -> DataFrame:
    """Parse ``path, line_no, line_text`` rows from plain log files into records."""
    log_name = F.substring_index(F.substring_index("path", "/", -1), ".", 1).alias(
        "log_name"
    )
    return parse_numbered_lines(lines.select("path", "line_no", log_name, "line_text"))


def parse_numbered_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered log lines into records, skipping each file's header (``line_no`` 1)."""
    return _with_fields(lines.filter(F.col("line_no") != 1))


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of fields. Unlike ``from_csv``, this preserves the field count for any log."""
    prefixed_line = F.concat(F.lit(","), line)
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(prefixed_line, F.lit(_CSV_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda head, tail: F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail),
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def _with_fields(lines: DataFrame) -> DataFrame:
    # Exploding a single-element array prevents Spark from inlining the split into every downstream filter.
    return lines.withColumn("fields", F.explode(F.array(split_csv(F.col("line_text")))))


def feed_property_sql(get_property: Callable[[Feed], int | str]) -> str:
    """Build a CASE expression for a property of each record's feed, so all logs can be processed in a single pass."""
    cases = (
        f"WHEN '{log}' THEN {get_property(feed)!r}" for log, feed in LOG_FEEDS.items()
    )
    return f"CASE log_name {' '.join(cases)} END"


def _parse_field(position: int | str, data_type: str) -> Column:
    return F.expr(parse_sql(f"get(fields, {position})", data_type))


def record_symbol() -> Column:
    return _parse_field(
        feed_property_sql(lambda feed: feed.columns.index("symbol")), "string"
    )


def record_timestamp() -> Column:
    """Parse a record's ``recv_unix``, the second-to-last field in every log."""
    return _parse_field("size(fields) - 2", "double")


def staging_reject_reason() -> Column:
    """Return the reason a record cannot be staged, or null if valid. Invalid values in other columns just become null."""
    side = F.coalesce(_parse_field(DEPTH.columns.index("side"), "string"), F.lit(""))
    return (
        F.when(
            F.size("fields")
            != F.expr(feed_property_sql(lambda feed: len(feed.fields))),
            "field_count",
        )
        .when(record_timestamp().isNull(), "bad_stamp")
        .when(F.col("log_name").isin(*DEPTH.logs) & ~side.isin(*SIDES), "bad_side")
    )


def loading_reject_reason() -> Column:
    """Return the reason a record cannot be loaded into its keyed table, or null if valid."""
    identifier = _parse_field(
        feed_property_sql(lambda feed: feed.columns.index(feed.id_column)), "bigint"
    )
    is_price_missing = (
        F.col("log_name").isin(*DEPTH.logs)
        & _parse_field(DEPTH.columns.index("price"), "double").isNull()
    )
    return staging_reject_reason().when(
        record_symbol().isNull() | identifier.isNull() | is_price_missing, "null_key"
    )


def parse_valid_records(
    records: DataFrame,
    feed: Feed,
    keep: Sequence[str] = (),
    fault: Column | None = None,
) -> DataFrame:
    """Parse a feed's valid records into typed rows. Depth records come from two logs.

    A record is valid when ``fault``, which defaults to ``staging_reject_reason()``, is null.
    """
    fault = staging_reject_reason() if fault is None else fault
    valid_records = records.filter(F.col("log_name").isin(*feed.logs)).filter(
        fault.isNull()
    )
    return valid_records.select(
        *keep,
        *(
            _parse_field(index, field.type).alias(field.name)
            for index, field in enumerate(feed.fields)
        ),
    )


def get_rejected_lines(records: DataFrame, fault: Column) -> DataFrame:
    """Return records where ``fault`` is not null, with their source metadata, reject ``reason`` and original text."""
    metadata_columns = [
        name
        for name in records.columns
        if name not in ("fields", "reason", "line_text")
    ]
    return records.select(*metadata_columns, fault.alias("reason"), "line_text").filter(
        F.col("reason").isNotNull()
    )
