"""Builders for small market data test inputs. All symbols, prices and messages are synthetic."""

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import (
    AGG_TRADE,
    BOOK_TICKER,
    DEPTH,
    LEVEL_KEYS,
    TICKER,
    TRADE,
    Feed,
)
from tickloom.functions.clock import DAY_MS, MINUTE_MS
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.operators.ticks import valid_ticks

# 2024-01-01T00:00:00Z. Builders take times as millisecond offsets from this timestamp.
START_MS = 1_704_067_200_000
PYARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def minute(number: int) -> int:
    return START_MS + number * MINUTE_MS


def build_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, PYARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(schema, rows))


def ticks(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    return valid_ticks(
        deduplicate_by_arrival(table(spark, feed.schema, rows), feed), feed
    )


def write_rows(directory: Path, schema: str, rows: Iterable[tuple]) -> None:
    """Append the rows to the directory as a new Parquet part file."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(schema, rows),
        directory / f"part-{len(list(directory.iterdir())):04}.parquet",
    )


def spark_only_uri(spark: SparkSession, directory: Path) -> str:
    """Return a URI for a local directory, using a custom scheme that Spark can open but Python libraries cannot."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.mounted.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set("fs.viewfs.mounttable.here.link./disk", "file:///")
    return f"mounted://here/disk{directory}"


def row(feed: Feed, offset_ms: int, **values) -> tuple:
    received = datetime(2024, 1, 1) + timedelta(milliseconds=offset_ms)
    timestamps = {
        "recv_unix": (START_MS + offset_ms) / 1000,
        "recv_iso": received.isoformat(timespec="microseconds") + "Z",
    }
    values = {"symbol": "AAA", **timestamps, **values}
    assert set(values) <= set(feed.columns)
    return tuple(values.get(name) for name in feed.columns)


def trade(
    trade_id, offset_ms, price=100.0, quantity=1.0, maker=False, **values
) -> tuple:
    return row(
        TRADE,
        offset_ms,
        trade_id=trade_id,
        price=price,
        quantity=quantity,
        is_the_buyer_the_market_maker=maker,
        **values,
    )


def quote(
    update_id, offset_ms, bid=99.0, ask=101.0, bid_qty=1.0, ask_qty=1.0, **values
) -> tuple:
    top_of_book = {
        "best_bid_price": bid,
        "best_ask_price": ask,
        "best_bid_qty": bid_qty,
        "best_ask_qty": ask_qty,
    }
    return row(
        BOOK_TICKER, offset_ms, order_book_update_id=update_id, **top_of_book, **values
    )


def level(update_id, offset_ms, side, price, qty, **values) -> tuple:
    return row(
        DEPTH,
        offset_ms,
        final_update_id=update_id,
        side=side,
        price=price,
        qty=qty,
        **values,
    )


def ticker(event_time, offset_ms, price, **values) -> tuple:
    return row(TICKER, offset_ms, event_time=event_time, last_price=price, **values)


def build_raw_frame(feed: Feed, values: tuple) -> tuple:
    """Serialize a row as a raw frame. Decimals are encoded as strings to match the wire format."""
    record, data = dict(zip(feed.columns, values)), {}
    for name, dtype, wire_key in feed.payload:
        if wire_key:
            parent, _, key = wire_key.rpartition(".")
            is_quoted = dtype == "double" and record[name] is not None
            (data.setdefault(parent, {}) if parent else data)[key] = (
                str(record[name]) if is_quoted else record[name]
            )
    if feed is DEPTH and record["side"] in LEVEL_KEYS:
        data[LEVEL_KEYS[record["side"]]] = [[str(record["price"]), str(record["qty"])]]
    return (
        json.dumps({"stream": f"aaa{feed.stream_tag}", "data": data}),
        round(record["recv_unix"] * 1000) * 1000,
    )


def generate_edge_case_rows(
    feed: Feed, n_rows: int = 1500, seed: int = 0
) -> list[tuple]:
    """Generate unordered rows spanning twelve days, including days with no data or only one minute of data.

    Rows are skewed toward one symbol. Timestamps tie and fall on minute boundaries, duplicate keys appear across
    days with different values, and any value may be null, zero, negative or non-finite.
    """
    rng = random.Random(f"{feed.name}-{seed}")
    day_minutes = DAY_MS // MINUTE_MS
    minutes = [
        *range(day_minutes - 25, day_minutes + 20),
        2 * day_minutes + 7,
        4 * day_minutes - 1,
        4 * day_minutes,
    ]
    minutes += range(11 * day_minutes + 3, 11 * day_minutes + 15)
    symbols = ["AAA"] * 6 + ["aaa", "Ω雲 B", "Ω雲 B", None]

    def maybe_corrupt(value):
        return (
            value
            if rng.random() < 0.93
            else rng.choice([None, 0.0, -1.0, math.nan, math.inf])
        )

    def random_price() -> float:
        return maybe_corrupt(100 + rng.randrange(-6, 7) / 4)

    def random_qty() -> float:
        return maybe_corrupt(rng.randrange(0, 9) / 8)

    def generate_row(index: int) -> tuple:
        minute_index = (
            minutes[index * len(minutes) // n_rows]
            if rng.random() < 0.9
            else rng.choice(minutes)
        )
        boundary_offsets = [0, 0, 1, 10_000, 30_000, 30_001, 58_999, 59_999]
        offset = minute_index * MINUTE_MS + rng.choice(
            [*boundary_offsets, rng.randrange(MINUTE_MS)]
        )
        key = rng.choice([index] * 8 + [rng.randrange(n_rows), index // 2 * 2, None])
        flag = rng.choice([True, True, False, False, None])
        common = {"symbol": rng.choice(symbols)}
        if feed is TRADE:
            return trade(
                key,
                offset,
                random_price(),
                random_qty(),
                flag,
                trade_time=START_MS + offset - 5,
                **common,
            )
        if feed is BOOK_TICKER:
            bid = 100 + rng.randrange(-6, 7) / 4
            return quote(
                key,
                offset,
                maybe_corrupt(bid),
                maybe_corrupt(bid + rng.randrange(-1, 4) / 4),
                random_qty(),
                random_qty(),
                **common,
            )
        if feed is DEPTH:
            side = rng.choice(["bid", "ask"] * 9 + ["BID", None])
            distance = rng.randrange(-1, 30) / 4 - (rng.random() < 0.02) * 4
            level_price = maybe_corrupt(
                100 - distance if side == "bid" else 100 + distance
            )
            first_id = key and key // 3 - rng.choice([0, 0, 0, 1])
            return level(
                key and key // 3,
                offset,
                side,
                level_price,
                random_qty(),
                first_update_id=first_id,
                **common,
            )
        if feed is TICKER:
            return ticker(key, offset, random_price(), **common)
        if feed is AGG_TRADE:
            ids = {
                "first_trade_id": index,
                "last_trade_id": index
                + rng.choice([-1, 0, 0, 0, 1, 2, 40, 700, 10**12]),
            }
            return row(
                feed,
                offset,
                aggregate_trade_id=key,
                price=random_price(),
                quantity=random_qty(),
                **ids,
                **common,
            )
        candle = {
            name: random_price()
            for name in ("open_price", "high_price", "low_price", "close_price")
        }
        start = rng.choice(
            [minute(minute_index)] * 8 + [minute(minute_index) + 30_000, None]
        )
        totals = {
            "base_asset_volume": random_qty(),
            "number_of_trades": rng.choice([0, 0, 1, 2, 9, None]),
        }
        state = {"kline_start_time": start, "is_this_kline_closed": flag}
        return row(feed, offset, event_time=key, **state, **candle, **totals, **common)

    rows = [generate_row(index) for index in range(n_rows)]
    rows += rng.sample(rows, n_rows // 20)
    rng.shuffle(rows)
    return rows
