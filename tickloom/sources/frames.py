"""Read and decode raw frames: ``{"stream": ..., "data": {...}}`` JSON messages from a multiplexed exchange connection.

Each frame has ``value`` (the message text) and ``recv_ts`` (the collector's receive timestamp).
Decoding requires no shuffle, and malformed frames never fail a job.
"""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import (
    CANDLE_KEY,
    DEPTH,
    FEEDS,
    KLINE_FEEDS,
    KLINES1,
    LEVEL_KEYS,
    Feed,
    Field,
)
from tickloom.functions.clock import SECOND_MS, to_epoch_ms, format_utc_timestamp
from tickloom.functions.values import parse_sql
from tickloom.runtime import cached
from tickloom.sources.files import stream_files

FRAME_SCHEMA = "value string, recv_ts timestamp_ltz"

_WIRE_KEYS = {
    field.wire_key for feed in FEEDS for field in feed.payload if field.wire_key
}
_DATA_KEYS = sorted({key.split(".")[0] for key in _WIRE_KEYS})
_CANDLE_KEYS = sorted(key.split(".")[1] for key in _WIRE_KEYS if "." in key)
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def read_frames(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read frames from Parquet or JSON files, or from ``text`` files with one raw message per line.

    For text input, ``recv_ts`` is set to the processing time. Use it for live capture only: a replay would
    assign every row to a different minute.
    """
    is_text = file_format == "text"
    schema = "value string" if is_text else FRAME_SCHEMA
    if streaming:
        frames = stream_files(spark, path, schema, file_format, files_per_batch)
    else:
        frames = spark.read.format(file_format).schema(schema).load(path)
    return frames.withColumn("recv_ts", F.current_timestamp()) if is_text else frames


def receive_timestamp_columns() -> list[Column]:
    """Return the ``recv_unix`` and ``recv_iso`` columns shared by all rows decoded from a frame."""
    recv_ts = F.col("recv_ts")
    return [
        (to_epoch_ms(recv_ts) / SECOND_MS).alias("recv_unix"),
        format_utc_timestamp(recv_ts).alias("recv_iso"),
    ]


def _json_key_to_field_name(key: str) -> str:
    """Map a JSON key to a field name. Spark names are case-insensitive, so keys like ``b`` and ``B`` would collide."""
    return key if key.islower() else f"upper_{key.lower()}"


def _build_struct_type(
    keys: Sequence[str], renamed: bool, list_type: str = "variant"
) -> str:
    """Build struct DDL with strings, so quoted and unquoted numbers parse alike. Keys that may hold arrays use ``list_type``."""
    fields = (
        f"{_json_key_to_field_name(key) if renamed else key}: {list_type if key in LEVEL_KEYS.values() else 'string'}"
        for key in keys
    )
    return f"struct<{', '.join(fields)}>"


def _parse_json_strict(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object that matches the schema.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a random sentinel that a message cannot forge.
    """
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_SENTINEL}":['),
            text,
            F.lit(f',{{"{_END_SENTINEL}":true}}]}}'),
        ),
        f"{_END_SENTINEL} array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, damaged string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "damaged",
        },
    )

    def extract_single_value(wrapper: Column) -> Column:
        values = wrapper[_END_SENTINEL]
        return F.when(
            wrapper["damaged"].isNull() & F.get(values, 1)[_END_SENTINEL],
            F.get(values, 0),
        )

    return F.transform(F.array(parsed), extract_single_value)[0]


def _to_variant(text: Column) -> Column:
    """Convert JSON text to a variant. Array elements that cannot be represented as variants become null."""
    items = F.transform(
        F.from_json(text, "array<string>"), lambda item: F.try_parse_json(item)
    )
    return F.coalesce(items.cast("variant"), F.try_parse_json(text))


def parse_envelope(frames: DataFrame) -> DataFrame:
    """Add ``stream`` and ``data``. At least one is null unless the frame is a JSON object with valid types for both."""

    def parse(list_type: str) -> Column:
        wire_schema, renamed_schema = (
            _build_struct_type(_DATA_KEYS, renamed, list_type)
            for renamed in (False, True)
        )
        message = _parse_json_strict(
            F.col("value"), f"stream: variant, data: {wire_schema}"
        )
        return message.cast(
            f"struct<stream: variant, data: {renamed_schema}, end_mark: boolean>"
        )

    def convert_levels_to_variant(envelope: Column) -> Column:
        for key, text in [(key, envelope["data"][key]) for key in LEVEL_KEYS.values()]:
            envelope = envelope.withField(f"data.{key}", _to_variant(text))
        return envelope

    # Variants reject objects with duplicate keys. Fall back to string fields only for frames that fail to parse.
    envelope = F.coalesce(
        parse("variant"),
        F.transform(F.array(parse("string")), convert_levels_to_variant)[0],
    )
    # Exploding a single-element array prevents Spark from inlining the parser into every downstream filter.
    parsed = frames.withColumn("envelope", F.explode(F.array(envelope)))
    stream = F.col("envelope.stream")
    stream_name = F.when(F.to_json(stream).startswith('"'), stream.cast("string"))
    envelope_fields = F.struct(
        stream_name.alias("stream"), F.col("envelope.data").alias("data")
    )
    return parsed.select(*frames.columns, F.inline(F.array(envelope_fields)))


def route_streams(envelopes: DataFrame) -> DataFrame:
    """Add ``feed``, the first feed whose tag appears in the stream name. This routes ``@kline_15m`` to ``klines1``."""
    matches = (
        F.when(F.col("stream").contains(feed.stream_tag), feed.name) for feed in FEEDS
    )
    return envelopes.withColumn(
        "feed", F.when(F.col("data").isNotNull(), F.coalesce(*matches))
    )


def parse_feed_messages(frames: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse frames for the given feeds into ``feed``, ``data`` and receive timestamps, dropping all other frames."""
    # A substring prefilter avoids parsing most unrelated frames. Keep any with Unicode escapes, which could encode a tag.
    substrings = [feed.stream_tag for feed in feeds] + ["\\u"]
    candidates = frames.filter(
        reduce(or_, (F.col("value").contains(substring) for substring in substrings))
    )
    routed = route_streams(parse_envelope(candidates)).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    return routed.select("feed", "data", *receive_timestamp_columns())


def with_outcome(frames: DataFrame) -> DataFrame:
    """Add ``outcome`` (the frame's feed name or reject reason) and a ``dropped`` flag."""
    has_envelope = F.col("stream").isNotNull() & F.col("data").isNotNull()
    is_object = _parse_json_strict(F.col("value"), "stream: string").isNotNull()
    reject_reason = (
        F.when(has_envelope, "unknown_stream")
        .when(is_object, "bad_envelope")
        .otherwise("not_json_object")
    )
    return route_streams(parse_envelope(frames)).select(
        *frames.columns,
        F.coalesce("feed", reject_reason).alias("outcome"),
        F.col("feed").isNull().alias("dropped"),
    )


def flatten(messages: DataFrame, feed: Feed) -> DataFrame:
    """Flatten ``parse_feed_messages`` output into typed rows for one feed. Missing or invalid values become null; the row is kept."""
    return _flatten_payload(messages.filter(F.col("feed") == feed.name), feed).drop(
        "feed"
    )


def decode(frames: DataFrame, feed: Feed) -> DataFrame:
    """Decode raw frames into typed rows for one feed, without deduplicating."""
    return flatten(parse_feed_messages(frames, [feed]), feed)


@contextmanager
def decoded(
    frames: DataFrame, feeds: Sequence[Feed]
) -> Iterator[dict[Feed, DataFrame]]:
    """Parse and cache a batch of frames once, then yield a mapping from each feed to its typed rows."""
    # Sorting by feed lets each reader skip the cached blocks of other feeds.
    with cached(
        parse_feed_messages(frames, feeds).sortWithinPartitions("feed", "recv_unix")
    ) as messages:
        yield {feed: flatten(messages, feed) for feed in feeds}


def decode_klines(frames: DataFrame) -> DataFrame:
    """Decode updates for all three kline feeds in a single pass, retaining the ``feed`` column."""
    return _flatten_payload(
        parse_feed_messages(frames, list(KLINE_FEEDS.values())), KLINES1
    )


def _flatten_payload(messages: DataFrame, feed: Feed) -> DataFrame:
    if feed is DEPTH:
        messages = _explode_depth_levels(messages)
    elif feed in KLINE_FEEDS.values():
        candle = F.from_json(
            F.col("data")[CANDLE_KEY], _build_struct_type(_CANDLE_KEYS, renamed=False)
        )
        messages = messages.withColumn(
            "candle", candle.cast(_build_struct_type(_CANDLE_KEYS, renamed=True))
        )

    def build_field_sql(field: Field) -> str:
        if field.wire_key is None:
            return field.name
        parent, _, key = field.wire_key.rpartition(".")
        field_path = f"{'candle' if parent else 'data'}.{_json_key_to_field_name(key)}"
        if field.wire_key in LEVEL_KEYS.values() and field.type == "bigint":
            # A variant renders 5.0 as "5", which would be accepted as an integer here but rejected for other keys.
            return f"IF(schema_of_variant({field_path}) IN ('BIGINT', 'STRING'), string({field_path}), NULL)"
        return f"string({field_path})"

    typed_exprs = (
        f"{parse_sql(build_field_sql(field), field.type)} AS {field.name}"
        for field in feed.payload
    )
    return messages.selectExpr("feed", *typed_exprs, "recv_unix", "recv_iso")


def _explode_depth_levels(updates: DataFrame) -> DataFrame:
    """Explode depth updates into one row per level, with ``side``, ``price`` and ``qty`` as strings.

    Levels without exactly two elements are dropped individually. Each side becomes its own row before its levels are
    exploded, so a query that filters on one side never explodes the other.
    """
    sides = [
        F.struct(F.lit(side).alias("side"), F.col("data")[key].alias("list"))
        for side, key in LEVEL_KEYS.items()
    ]
    header = F.col("data").dropFields(*LEVEL_KEYS.values()).alias("data")
    return (
        updates.select(
            "feed", header, "recv_unix", "recv_iso", F.inline(F.array(*sides))
        )
        .withColumn(
            "level", F.explode(F.try_variant_get("list", "$", "array<array<string>>"))
        )
        .filter(F.size("level") == 2)
        .withColumns({"price": F.get("level", 0), "qty": F.get("level", 1)})
    )
