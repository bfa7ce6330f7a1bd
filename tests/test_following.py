"""Tests for incremental ingestion of logs that grow between runs. All lines, valid or malformed, are synthetic."""

import codecs
import os
import random
import shutil
from pathlib import Path

import pytest

from tests.builders import build_raw_frame, spark_only_uri, table, trade, write_rows
from tests.compare import assert_rows
from tests.costs import measured
from tests.stops import run_with_failure_at
from tickloom.feeds import BOOK_TICKER, TRADE
from tickloom.functions.clock import DAY_MS
from tickloom.plans.follow import LogFollower
from tickloom.sources import tails
from tickloom.sources.frames import FRAME_SCHEMA, read_frames
from tickloom.sources.landing import (
    find_logs,
    read_landing_csv,
    read_completion_markers,
    parse_valid_records,
    write_landing_csv,
)
from tickloom.sources.ledger import LogOffsetStore, list_superseded_ledgers
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import capture_frames

HEADER = ",".join(BOOK_TICKER.columns).encode() + b"\r\n"


def line(update_id, recv_unix=5.0, symbol="AAA"):
    return f"{update_id},{symbol},99,1,101,1,{recv_unix},t\r\n".encode()


def append_bytes(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as output:
        output.write(content)


def absorb(offset_store):
    increment = offset_store.read(offset_store.backlog())
    offset_store.advance(increment)
    return increment


@pytest.fixture
def logs(tmp_path):
    return tmp_path / "my [logs] 5%"


@pytest.fixture
def follower(spark, logs, tmp_path):
    return LogFollower(str(logs), Warehouse(spark, f"{tmp_path}/tables"))


def read_stored_quotes(follower):
    return (
        follower.warehouse.feed_table(BOOK_TICKER)
        .read()
        .select("order_book_update_id", "symbol", "recv_unix")
    )


@pytest.mark.parametrize("can_seek", [True, False])
def test_read_tails_returns_complete_lines_for_random_byte_ranges(
    spark, logs, monkeypatch, can_seek
):
    session = spark.newSession()
    rng = random.Random(2)
    ranges = []
    expected_lines = []
    expected_deltas = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    monkeypatch.setattr(tails, "BLOCK_BYTES", 7)
    monkeypatch.setattr(tails, "_LINE_BITS", 2)
    for i in range(30):
        text = "".join(
            rng.choices(
                ["a", "雲", "\r", "\n", "\r\n", "long" * 5], k=rng.randrange(1, 60)
            )
        )
        path, content = f"é+{i}/log", codecs.BOM_UTF8 * (i % 2) + text.encode()
        size = rng.choice([len(content), rng.randint(1, len(content))])
        byte_offset = content.rfind(b"\n", 0, rng.randrange(size)) + 1
        line_offset, new_lines = (
            content.count(b"\n", 0, byte_offset),
            content[byte_offset:size].split(b"\n")[:-1],
        )
        append_bytes(logs / path, content)
        ranges.append((path, size, line_offset, byte_offset))
        expected_lines += (
            (path, n, raw.removesuffix(b"\r").decode())
            for n, raw in enumerate(new_lines, line_offset + 1)
            if n > 1
        )
        expected_deltas += [
            (path, len(new_lines), sum(map(len, new_lines)) + len(new_lines))
        ] * bool(new_lines)
    ranges_df = table(
        session,
        "path string, size bigint, from_lines bigint, from_bytes bigint",
        ranges,
    )
    lines_df, deltas_df = tails.read_tails(
        str(logs) if can_seek else spark_only_uri(spark, logs), ranges_df, 100
    )
    assert_rows(lines_df.filter("line_no > 1"), expected_lines)
    assert_rows(deltas_df.drop("ending"), expected_deltas)
    for row in deltas_df.join(ranges_df, "path").collect():
        assert row.ending and (logs / row.path).read_bytes()[
            : row.from_bytes + row.new_bytes
        ].endswith(row.ending)


def test_reads_only_appended_lines(logs, follower):
    log_file = logs / "bookTicker.csv"
    offset_store = follower.ledger
    append_bytes(log_file, HEADER + b"".join(map(line, range(500))))
    absorb(offset_store)
    # Overwrite the earlier lines with newlines so that rereading them would shift the line numbers.
    log_file.write_bytes(
        log_file.read_bytes()[-tails.TAIL_FINGERPRINT_BYTES :].rjust(
            log_file.stat().st_size, b"\n"
        )
    )
    append_bytes(log_file, b"".join(map(line, range(500, 510))) + b"510,AA")
    lines_df = absorb(offset_store).records.select("line_no", "line_text")
    assert_rows(
        lines_df,
        [
            (update_id + 2, line(update_id).decode().strip())
            for update_id in range(500, 510)
        ],
    )
    assert not absorb(offset_store)


def test_each_pass_loads_new_complete_lines_regardless_of_mtime(spark, logs, follower):
    active_log = logs / "bookTicker.csv"
    old_log = logs / "old/bookTicker.csv"
    multibyte_line = line(2, symbol="雲")
    append_bytes(
        active_log, initial_bytes := HEADER + line(1) + line(1, 4.0) + b"broken\r\n"
    )
    append_bytes(active_log, multibyte_line[:3])
    append_bytes(logs / "new/trade.csv", b"")
    append_bytes(logs / "bookTicker.csv.bak", HEADER + line(9))
    empty_log_row = ("new/trade.csv", 0, 0, 0, 0, 0, 0)
    assert_rows(
        follower.run_pass(),
        [("bookTicker.csv", 4, len(initial_bytes), 3, 1, 1, 1), empty_log_row],
    )

    append_bytes(active_log, multibyte_line[3:] + b"\r\n" + line(3)[:-1])
    append_bytes(
        old_log, backfill := HEADER + line(1, 1.0) + line(2, symbol="雲") + line(4)
    )
    os.utime(old_log, (0, 0))
    offsets = (
        "bookTicker.csv",
        6,
        len(initial_bytes + multibyte_line) + 2,
        len(line(3)) - 1,
    ), ("old/bookTicker.csv", 4, len(backfill), 0)
    assert_rows(
        follower.run_pass(),
        [(*offsets[0], 1, 0, 1), (*offsets[1], 0, 2, 1), empty_log_row],
    )
    assert_rows(
        read_stored_quotes(follower), [(1, "AAA", 4), (2, "雲", 5), (4, "AAA", 5)]
    )
    quarantined_df = spark.read.parquet(follower.quarantine.path).select(
        follower.quarantine.columns
    )
    assert_rows(
        quarantined_df,
        [
            ("bookTicker.csv", 4, "field_count", "broken"),
            ("bookTicker.csv", 6, "field_count", ""),
        ],
    )

    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in Path(follower.warehouse.root).rglob("*")
    }
    assert_rows(
        follower.run_pass(),
        [*((*offset, 0, 0, 0) for offset in offsets), empty_log_row],
    )
    assert {
        path: path.stat().st_mtime_ns
        for path in Path(follower.warehouse.root).rglob("*")
    } == mtimes_before


def test_truncated_or_replaced_log_is_read_from_start(logs, follower):
    log_file = logs / "bookTicker.csv"
    append_bytes(log_file, HEADER + line(1))
    follower.run_pass()
    log_file.write_bytes(b"")
    follower.run_pass()
    append_bytes(log_file, HEADER + line(2) + line(3))
    assert_rows(follower.run_pass().select("n_lines", "n_stored"), [(3, 2)])
    log_file.write_bytes(HEADER + line(4) + line(5) + line(6))
    assert_rows(follower.run_pass().select("n_lines", "n_stored"), [(4, 3)])


@pytest.mark.parametrize("can_seek", [True, False])
def test_same_size_log_is_reingested_only_if_content_changed(
    spark, logs, tmp_path, can_seek
):
    log_file = logs / "bookTicker.csv"
    append_bytes(log_file, HEADER + line(1) + line(2))
    follower = LogFollower(
        str(logs) if can_seek else spark_only_uri(spark, logs),
        Warehouse(spark, f"{tmp_path}/t"),
    )
    follower.run_pass()
    for mtime, (update_ids, expected_counts) in enumerate(
        [((3, 4), (0, 2)), ((4, 5), (1, 1)), ((4, 5), (0, 0))], 1
    ):
        log_file.write_bytes(HEADER + b"".join(map(line, update_ids)))
        os.utime(log_file, (mtime, mtime))
        assert_rows(
            follower.run_pass().select("n_repeats", "n_stored"), [expected_counts]
        )
    assert_rows(
        read_stored_quotes(follower),
        [(update_id, "AAA", 5) for update_id in range(1, 6)],
    )


def test_retry_after_each_write_failure_preserves_tables_and_counts(logs, follower):
    log_file = logs / "bookTicker.csv"
    quotes_table = follower.warehouse.feed_table(BOOK_TICKER)
    append_bytes(
        log_file, HEADER + line(1) + line(1) + line(2, 90_000.0) + b"broken\r\n"
    )
    for target, step in (
        (follower.journal, 3),
        (quotes_table, 1),
        (follower.quarantine, 2),
        (follower.ledger.positions, 3),
    ):
        assert run_with_failure_at(step, target, follower.run_pass)
    append_bytes(log_file, line(2) + line(3) + b"broken\r\n")
    assert_rows(
        follower.run_pass().select("n_lines", "n_failed", "n_repeats", "n_stored"),
        [(8, 2, 2, 3)],
    )
    assert_rows(
        read_stored_quotes(follower), [(1, "AAA", 5), (2, "AAA", 90_000), (3, "AAA", 5)]
    )
    assert_rows(follower.quarantine.read().select("line_no"), [(5,), (8,)])
    for version_dir in list_superseded_ledgers(follower.warehouse):
        shutil.rmtree(version_dir)
    assert len(
        list(Path(follower.ledger.path).parent.rglob("version=*"))
    ) == 2 and not absorb(follower.ledger)


def test_directory_without_logs_returns_no_rows(follower):
    assert_rows(follower.run_pass(), [])


@pytest.mark.parametrize("all_grow", [False, True])
def test_rerun_py4j_call_count_does_not_scale_with_log_count(
    spark, logs, follower, monkeypatch, all_grow
):
    offset_store = follower.ledger
    client = spark._sc._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, *args: calls.append(cmd[0]) or original_send(cmd, *args),
    )

    def count_rerun_calls(log_ids):
        for log_id in log_ids:
            append_bytes(logs / f"{log_id}/bookTicker.csv", HEADER + line(log_id))
        absorb(offset_store)
        for log_file in logs.glob("*/*.csv") if all_grow else ():
            append_bytes(log_file, line(999))
        calls.clear()
        assert bool(absorb(offset_store)) == all_grow
        return calls.count("c")

    assert count_rerun_calls(range(2)) + 20 > count_rerun_calls(range(2, 150))


def test_completed_day_partitions_are_skipped_until_late_data_arrives(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    frames_dir = tmp_path / "frames"
    offset_store = LogOffsetStore(
        Warehouse(spark, f"{tmp_path}/tables"), landing, "test"
    )

    def capture(*rows):
        write_rows(
            frames_dir, FRAME_SCHEMA, [build_raw_frame(TRADE, row) for row in rows]
        )
        capture_frames(
            read_frames(spark, str(frames_dir), streaming=True), landing
        ).awaitTermination()
        increment = absorb(offset_store)
        assert_rows(parse_valid_records(increment.records, TRADE), rows)
        return {
            int(row.path.split("/")[1][-2:])
            for row in increment.progress.filter("path LIKE 'trade/%'").collect()
        }

    assert capture(trade(1, 0), trade(2, DAY_MS), trade(3, 2 * DAY_MS)) == {1, 2, 3}
    assert sorted(read_completion_markers(spark, landing)) == [
        "2024-01-01",
        "2024-01-02",
    ]
    assert capture(trade(4, 3 * DAY_MS)) == {3, 4}
    assert capture(trade(5, 7)) == {1, 4}
    first_day_df = read_landing_csv(
        spark, landing, find_logs(spark, landing, "2024-01-01")
    )
    assert_rows(parse_valid_records(first_day_df, TRADE), [trade(1, 0), trade(5, 7)])

    append_bytes(Path(landing, "collector/bookTicker.csv"), HEADER + line(1))
    assert_rows(
        absorb(offset_store).records.select("path", "line_no"),
        [("collector/bookTicker.csv", 2)],
    )


def test_capture_scans_frames_once_and_tracks_days_of_undecodable_frames(
    spark, tmp_path
):
    landing = f"{tmp_path}/landing"
    frames_dir = tmp_path / "frames"

    def capture(frames):
        write_rows(frames_dir, FRAME_SCHEMA, frames)
        capture_frames(
            read_frames(spark, str(frames_dir), streaming=True), landing
        ).awaitTermination()
        return sorted(read_completion_markers(spark, landing))

    frames = [build_raw_frame(TRADE, trade(i % 100, 0)) for i in range(200)]
    _, next_day_ts = build_raw_frame(TRADE, trade(1, DAY_MS))
    assert capture([]) == []
    with measured(spark) as metrics:
        assert capture([*frames, ("torn", next_day_ts)]) == ["2024-01-01"]
    assert len(frames) < metrics.rows_read < 2 * len(frames)
    assert capture([(None, None)]) == ["1970-01-01", "2024-01-01"]


def test_offsets_for_captured_files_require_no_join(spark, tmp_path):
    landing = tmp_path / "landing"
    offset_store = LogOffsetStore(
        Warehouse(spark, f"{tmp_path}/tables"), str(landing), "run"
    )

    def get_offsets(increment):
        return increment.progress.select("path", "n_lines", "n_bytes")

    assert_rows(get_offsets(absorb(offset_store)), [])
    rows = [trade(1, 0), trade(1, 0), trade(None, 0), trade(2, 0, recv_unix=None)]
    write_landing_csv(table(spark, TRADE.schema, rows), str(landing), "trade", "0")
    captured_offsets = [
        (path, None, (landing / path).stat().st_size)
        for path in find_logs(spark, str(landing))
    ]
    backlog = offset_store.backlog()
    with measured(spark) as metrics:
        increment = offset_store.read(backlog)
    assert metrics.stages == 2
    assert_rows(get_offsets(increment), captured_offsets)
    offset_store.advance(increment)

    append_bytes(landing / "bookTicker.csv", HEADER + line(1))
    for has_new_data in (True, False):
        increment = absorb(offset_store)
        assert bool(increment) == has_new_data
        assert_rows(
            get_offsets(increment),
            [*captured_offsets, ("bookTicker.csv", 2, len(HEADER + line(1)))],
        )
