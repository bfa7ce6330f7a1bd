"""Tests for reading, writing and staging CSV logs. All lines, valid or malformed, are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import level, table, trade
from tests.compare import assert_rows
from tickloom.feeds import BOOK_TICKER, DEPTH, FEEDS, TRADE
from tickloom.plans import end_to_end, load
from tickloom.plans.audit import quarantine_lines
from tickloom.plans.end_to_end import Project
from tickloom.plans.load import (
    load_log_folder,
    rejected_lines_path,
    stage_logs,
    staging_report,
)
from tickloom.sources.dataset import LINE_SCHEMA, Dataset
from tickloom.sources.landing import (
    parse_numbered_lines,
    read_landing_csv,
    split_csv,
    parse_valid_records,
    write_landing_csv,
)
from tickloom.sources.warehouse import Warehouse


def records(spark, log_name, *lines):
    numbered_lines = [
        (1, line_no, log_name, text)
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    return parse_numbered_lines(table(spark, LINE_SCHEMA, numbered_lines))


def test_split_csv_matches_python_csv_reader(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('a,," \\Ω', k=rng.randrange(1, 10))) for _ in range(2000)
    }
    lines.add('"' + "x" * 100_000 + '",y')
    split_df = table(spark, "line string", [(line,) for line in lines]).select(
        "line", split_csv(F.col("line"))
    )
    assert dict(split_df.collect()) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_invalid_lines_are_quarantined_with_first_failure_reason(spark, tmp_path):
    expected_reasons = {
        "": "field_count",
        "d,1,AAA,1,2,100,1,bid,5.0": "field_count",
        "d,1,AAA,1,2,100,1,bid,5.0,t,": "field_count",
        'd,1,"AAA,1,2,100,1,bid,5.0,t': "field_count",
        ",".join(DEPTH.columns): "bad_stamp",
        "d,1,,1,2,100,1,BID,inf,t": "bad_stamp",
        "d,1,,1,2,100,1,ask ,5.0,t": "bad_side",
        "d,1,AAA,1,2,100,1,,5.0,t": "bad_side",
        'd,1,"",1,2,100,1,bid,5.0,t': "null_key",
        "d,1,AAA,1,2,NaN,1,bid,5.0,t": "null_key",
    }
    lines_df = records(
        spark, "events_bids", *expected_reasons, "d,x,AAA,x,2,100,x,ask,5e0,"
    )
    assert_rows(
        quarantine_lines(lines_df, str(tmp_path)).select("line_text", "reason"),
        expected_reasons.items(),
    )


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    symbols = [
        " padded ",
        'a "quoted", name',
        "back\\slash",
        "two\nlines",
        "dos\r\nline",
        "#hash",
        "Ω雲",
        None,
    ]
    rows = [
        trade(n, n, 1e-9 * n, 1e21, bool(n % 2), symbol=text, event_type=text)
        for n, text in enumerate(symbols)
    ]
    rows.append(trade(None, 9, None, None, None))
    for batch_id, batch_rows in [
        ("first", rows[:4]),
        ("second", rows[4:]),
        ("second", rows[4:]),
    ]:
        write_landing_csv(
            table(spark, TRADE.schema, batch_rows), str(tmp_path), "trade", batch_id
        )
    assert_rows(
        parse_valid_records(read_landing_csv(spark, str(tmp_path)), TRADE), rows
    )


def test_written_lines_match_log_format(spark, tmp_path):
    write_landing_csv(
        table(spark, TRADE.schema, [trade(1, 500, maker=True)]).coalesce(1),
        str(tmp_path),
        "trade",
        "0",
    )
    (csv_file,) = tmp_path.glob("trade/day=2024-01-01/batch=0/*.csv")
    expected_line = (
        ",,AAA,1,100.0,1.0,,,,True,1704067200.500,2024-01-01T00:00:00.500000Z"
    )
    assert csv_file.read_text().splitlines() == [",".join(TRADE.columns), expected_line]


def test_bids_and_asks_are_written_separately_and_read_as_one_feed(spark, tmp_path):
    rows = [level(1, 0, "bid", 99.0, 1.0), level(1, 0, "ask", 101.0, 0.0)]
    for log_name in DEPTH.logs:
        write_landing_csv(
            table(spark, DEPTH.schema, rows), str(tmp_path), log_name, "0"
        )
    depth_df = parse_valid_records(
        read_landing_csv(spark, str(tmp_path)), DEPTH, keep=["log_name"]
    )
    assert_rows(depth_df, [("events_bids", *rows[0]), ("events_asks", *rows[1])])


def test_unclosed_quote_in_appended_file_rejects_only_that_line(spark, tmp_path):
    lines = [",".join(BOOK_TICKER.columns), '1,"AA', "2,AAA,99,1,101,1,5.0,t"]
    (tmp_path / "bookTicker.csv").write_text("\r\n".join(lines) + "\r\n")
    staging = Dataset(spark, f"{tmp_path}/staging")
    stage_logs(read_landing_csv(spark, str(tmp_path)), staging, (BOOK_TICKER,))
    assert_rows(staging.staged(BOOK_TICKER), [(2, "AAA", 99, 1, 101, 1, 5, "t")])
    (rejected_row,) = spark.read.parquet(rejected_lines_path(staging)).collect()
    assert (rejected_row.reason, rejected_row.line_text) == ("field_count", '1,"AA')
    assert (rejected_row.path, rejected_row.line_no) == ("bookTicker.csv", 2)


def test_load_log_folder_reports_lineage_for_every_line(spark, tmp_path):
    header = ",".join(BOOK_TICKER.columns)
    log_dir = tmp_path / "my [logs]"
    early = "1,AAA,99,1,101,1,4.0,t"
    late = "1,AAA,98,1,101,1,5.0,t"
    other = "2,AAA,99,1,101,1,5.0,t"
    logs = {
        "bookTicker.csv": [late, "", header, other, other],
        "é +1%/bookTicker.csv": [",AAA,1,1,1,1,5.0,t", early],
    }
    ignored_files = dict.fromkeys(
        ["bookTicker.csv.bak", "bookTicker2.csv", "old.bookTicker.csv"],
        ["3,AAA,1,1,1,1,1.0,t"],
    )
    for name, lines in (logs | ignored_files).items():
        (log_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (log_dir / name).write_text("".join(f"{line}\r\n" for line in [header, *lines]))
    root_log, nested_log = logs
    expected = [
        (root_log, 2, "repeat", nested_log, 3),
        (root_log, 3, "field_count", None, None),
        (root_log, 4, "bad_stamp", None, None),
        (root_log, 5, "stored", root_log, 5),
        (root_log, 6, "repeat", root_log, 5),
        (nested_log, 2, "null_key", None, None),
        (nested_log, 3, "stored", nested_log, 3),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    load_log_folder(str(log_dir), warehouse)
    assert_rows(load_log_folder(str(log_dir), warehouse), expected)
    assert_rows(
        warehouse.feed_table(BOOK_TICKER)
        .read()
        .select("order_book_update_id", "recv_unix"),
        [(1, 4), (2, 5)],
    )
    quarantined_df = spark.read.parquet(warehouse.path("quarantined_lines")).select(
        "line_no", "line_text"
    )
    assert_rows(quarantined_df, [(3, ""), (4, header), (2, logs[nested_log][0])])


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "trade.csv").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(1, 2001))
    )
    lines_df = read_landing_csv(session, str(tmp_path)).select("line_no", "line_text")
    assert_rows(lines_df, [(line_no, str(line_no)) for line_no in range(2, 2001)])


def test_staging_overwrites_previous_batch(spark, tmp_path):
    staging = Dataset(spark, str(tmp_path))
    stage_logs(records(spark, "events_asks", "d,1,AAA,1,2,100,1,ask,5.0,t"), staging)
    stage_logs(
        records(
            spark,
            "bookTicker",
            "2,,99,n/a,101,1,5.0,t",
            "2,,99,n/a,101,1,5.0,t",
            "torn",
        ),
        staging,
    )
    report = {row.feed: row[1:] for row in staging_report(staging).collect()}
    assert report.pop("book_ticker") == (3, 1, 2, 4)
    assert list(report.values()) == [(0, 0, 0, 0)] * 7


def test_uncached_staging_of_captured_logs_matches_cached_staging(
    spark, tmp_path, monkeypatch
):
    project = Project(spark, f"{tmp_path}/root")
    baseline = Dataset(spark, f"{tmp_path}/expected")
    trades = [
        trade(1, 0),
        trade(1, 0),
        trade(None, 0),
        trade(2, 0, symbol=None),
        trade(3, 0, symbol='a,"b\nc'),
    ]
    levels = [
        level(1, 0, "bid", 99.0, None),
        level(1, 0, "ask", 101.0, 1.0, recv_unix=None),
    ]
    write_landing_csv(table(spark, TRADE.schema, trades), project.landing, "trade", "0")
    for log_name in DEPTH.logs:
        write_landing_csv(
            table(spark, DEPTH.schema, levels), project.landing, log_name, "0"
        )
    stage_logs(read_landing_csv(spark, project.landing), baseline)

    monkeypatch.delattr(load, "cached")
    for downstream_step in ("load_feeds", "build_metrics"):
        monkeypatch.setattr(end_to_end, downstream_step, lambda *args: None)
    end_to_end.ingest_new_logs(project, project.landing)
    for feed in FEEDS:
        assert_rows(
            project.staging.staged(feed),
            {TRADE: trades, DEPTH: levels[:1]}.get(feed, []),
        )
    rejected_df, expected_df = (
        spark.read.parquet(rejected_lines_path(staging))
        for staging in (project.staging, baseline)
    )
    assert_rows(
        rejected_df.select("log_name", "reason"), [("events_asks", "bad_stamp")]
    )
    assert (
        rejected_df.dtypes == expected_df.dtypes
        and rejected_df.collect() == expected_df.collect()
    )

    write_landing_csv(
        table(spark, TRADE.schema, [trade(4, 0)]), project.landing, "trade", "1"
    )
    end_to_end.ingest_new_logs(project, project.landing)
    assert_rows(
        staging_report(project.staging).filter("n_lines > 0").select("feed", "n_lines"),
        [("trade", 1)],
    )


def test_directory_without_logs_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing_csv(spark, str(tmp_path))
