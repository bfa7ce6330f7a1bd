"""Test keyed inserts, upserts and compaction on Parquet tables."""

import math
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import level, minute, table, ticker, ticks, trade, write_rows
from tests.compare import assert_rows
from tests.costs import measured
from tests.stops import simulate_restart, inject_failure_at_each_step
from tickloom.feeds import DEPTH, FEEDS, TICKER, TRADE
from tickloom.functions.clock import DAY_MS, HOUR_MS
from tickloom.operators.keyed import deduplicate_by_arrival
from tickloom.operators.minutes import minute_trades, rolling_vol_5m
from tickloom.plans.load import load_feeds, merge_feeds
from tickloom.plans.metrics import refresh_volatility, upsert_with_actions
from tickloom.sources import files, tables
from tickloom.sources.tables import FeedTable, MinuteSet, MinuteTable
from tickloom.sources.warehouse import Warehouse

MINUTES_PER_DAY = 1440


@pytest.fixture
def trades(spark, tmp_path):
    return FeedTable(spark, f"{tmp_path}/trade", TRADE)


@pytest.fixture
def notes(spark, tmp_path):
    return MinuteTable(
        spark, f"{tmp_path}/notes", "note string", required=["note"], grace_s=0
    )


def create_notes_df(spark, *rows, symbol="AAA"):
    notes = [(symbol, minute(offset), note) for offset, note in rows]
    return table(spark, "symbol string, bucket_ms bigint, note string", notes)


def test_dedup_keeps_entire_first_row_and_orders_nulls_last(spark):
    expected = [
        trade(1, 0, None),
        trade(2, 0, 5.0, 9.0),
        trade(3, 0, maker=False),
        trade(1, 9, symbol="aaa"),
    ]
    duplicates = [
        trade(1, 1),
        trade(3, 0, maker=True),
        *(trade(2, 0, price) for price in (math.nan, -math.inf, 6.0)),
    ]
    rows = [*duplicates, *expected, *expected, trade(None, 0), trade(4, 0, symbol=None)]
    assert_rows(
        deduplicate_by_arrival(table(spark, TRADE.schema, rows), TRADE), expected
    )


def test_insert_ignore_keeps_existing_row_over_earlier_duplicate_from_another_day(
    spark, trades
):
    trades.insert_ignore(
        table(spark, TRADE.schema, [trade(1, DAY_MS), trade(2, DAY_MS)])
    )
    for _ in range(2):
        trades.insert_ignore(
            table(spark, TRADE.schema, [trade(2, 0, 7.0), trade(3, 0)])
        )
    assert_rows(trades.read(), [trade(1, DAY_MS), trade(2, DAY_MS), trade(3, 0)])
    assert trades.partitions() == ["day=2024-01-01/hour=00", "day=2024-01-02/hour=00"]


def test_large_table_lookup_prunes_files_by_id_range(spark, trades, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNINDEXED_BYTES", 0)
    existing_rows = [
        trade(10 * day + n, day * DAY_MS + n, symbol=symbol)
        for symbol in "AB"
        for day in range(3)
        for n in (0, 2)
    ]
    trades.insert_ignore(table(spark, TRADE.schema, existing_rows))
    new_rows = [
        trade(11, 2 * DAY_MS, symbol="A"),
        trade(99, 5, symbol="B"),
        trade(1, 7 * DAY_MS, symbol="C"),
    ]
    ignored_rows = [
        trade(12, 7 * DAY_MS, symbol="A"),
        trade(None, 0),
        trade(0, 0, symbol=None),
    ]
    batch_df = table(spark, TRADE.schema, new_rows + ignored_rows)
    candidates_df = trades.near(batch_df)
    assert_rows(candidates_df.select("symbol", "trade_id"), [("A", 10), ("A", 12)])
    assert all("day=2024-01-02" in file for file in candidates_df.inputFiles())

    trades.insert_ignore(batch_df)
    trades.insert_ignore(
        batch_df.withColumn("recv_unix", batch_df.recv_unix + 9 * 86_400)
    )
    assert_rows(trades.read(), existing_rows + new_rows)


def test_lookup_with_old_and_new_ids_reads_only_matching_partition(
    spark, trades, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNINDEXED_BYTES", 0)
    trades.insert_ignore(
        table(spark, TRADE.schema, [trade(i, i * 8 * HOUR_MS) for i in range(30)])
    )
    candidates_df = trades.near(
        table(spark, TRADE.schema, [trade(1, 10 * DAY_MS), trade(30, 10 * DAY_MS)])
    )
    assert_rows(candidates_df, [trade(1, 8 * HOUR_MS)])
    assert [
        "day=2024-01-01/hour=08" in file for file in candidates_df.inputFiles()
    ] == [True]


def test_out_of_range_timestamps_are_stored_and_aggregated(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    timestamps = [-1e300, -5.0, 1.7e12, 1e300]
    rows = [trade(n, 0, recv_unix=ts) for n, ts in enumerate(timestamps)]
    load_feeds({TRADE: table(spark, TRADE.schema, rows)}, warehouse)
    minute_table = warehouse.minute_table("minute_trades")
    minute_table.upsert(minute_trades(warehouse.ticks(TRADE)))
    assert (minute_table.read().count(), minute_table.partitions()) == (
        4,
        ["day=1970-01-01/hour=00", "day=9999-12-31/hour=00"],
    )


def test_temporary_files_from_aborted_append_are_not_committed(spark, trades, tmp_path):
    batch_df = table(spark, TRADE.schema, [trade(1, 0)])
    committed_table = FeedTable(spark, f"{tmp_path}/finished", TRADE)
    committed_table.append(batch_df)
    shutil.copytree(
        committed_table.path,
        f"{trades.path}/_temporary/0/task_202401010000_0001_m_000000",
    )
    trades.insert_ignore(batch_df)
    assert_rows(trades.read(), [trade(1, 0)])


def test_files_are_sorted_by_symbol_and_time(spark, trades):
    rows = [
        trade(n, n * 7_919_000 % (2 * DAY_MS), symbol="CAB"[n % 3]) for n in range(300)
    ]
    trades.insert_ignore(table(spark, TRADE.schema, rows))
    data_files = list(Path(trades.path).rglob("*.parquet"))
    assert len(data_files) >= 2
    for file in data_files:
        sort_keys = [
            (row["symbol"], row["recv_unix"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_rejected_rows_are_stored_once_with_reason(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [
        level(1, 0, "bid", 9.0, None),
        level(1, 0, "BID", 9.0, 1.0),
        level(1, 0, "ask", math.inf, 1.0),
    ]
    for _ in range(2):
        load_feeds({DEPTH: table(spark, DEPTH.schema, rows)}, warehouse)
    warehouse.register_views()
    assert_rows(
        spark.sql("SELECT feed, reason FROM rejected_rows"),
        [("depth", "bad_side"), ("depth", "null_key")],
    )
    assert_rows(spark.table("depth").drop("day"), rows[:1])
    assert spark.table("features_minute").count() == 0


def test_merge_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    batches = {
        TRADE: table(
            spark, TRADE.schema, [trade(1, 0), trade(1, 1), trade(2, 0), trade(None, 0)]
        )
    }
    assert_rows(
        merge_feeds(batches, warehouse).filter("feed = 'trade'"),
        [("trade", 0, 4, 1, 0, 2, 2)],
    )
    assert_rows(
        merge_feeds(batches, warehouse).filter("feed = 'trade'"),
        [("trade", 2, 4, 1, 3, 0, 2)],
    )


def test_merge_report_scans_batch_and_inserted_rows_once_and_skips_existing_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    load_feeds(
        {
            TRADE: table(
                spark, TRADE.schema, [trade(trade_id, 0) for trade_id in range(100)]
            )
        },
        warehouse,
    )
    write_rows(
        tmp_path / "batch", TRADE.schema, [trade(99, 1), trade(100, 1), trade(100, 2)]
    )
    n_footers = len(warehouse.feed_table(TRADE).data_files())
    report_df = merge_feeds({TRADE: spark.read.parquet(f"{tmp_path}/batch")}, warehouse)
    with measured(spark) as cost:
        rows = report_df.collect()
    assert ("trade", 100, 3, 0, 1, 1, 101) in rows
    # Generating the list of all feeds reads one extra row.
    assert cost.rows_read == n_footers + 3 + 1 + 1
    assert report_df.sparkSession is spark


def test_merge_report_handles_edge_case_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/my tables")
    for existing_row in (level(1, 0, "bid", 9.0, 1.0), level(1, 0, "ask", 0.0, 1.0)):
        load_feeds({DEPTH: table(spark, DEPTH.schema, [existing_row])}, warehouse)
    load_feeds({TICKER: table(spark, TICKER.schema, [ticker(1, 0, 5.0)])}, warehouse)
    warehouse.feed_table(DEPTH).compact("2024-01-02")
    matched = [level(1, DAY_MS, "bid", 9.0, 2.0)] * 2 + [level(1, 0, "ask", -0.0, 1.0)]
    new = [level(1, 0, "ask", 9.0, None)] * 3 + [
        level(1, 0, "bid", 9.0, 1.0, symbol="aaa")
    ]
    rejected = [
        level(1, 0, "BID", 9.0, 1.0),
        level(1, 0, None, 9.0, 1.0),
        *[level(1, 0, "bid", math.nan, 1.0)] * 2,
    ]
    rows_by_feed = {
        DEPTH: matched + new + rejected,
        TRADE: [trade(1, 0, recv_unix=None), trade(1, 0, symbol=None)],
        TICKER: [],
    }
    report_df = merge_feeds(
        {
            feed: table(spark, feed.schema, batch)
            for feed, batch in rows_by_feed.items()
        },
        warehouse,
    )
    expected = [
        ("depth", 2, 11, 4, 3, 2, 4),
        ("trade", 0, 2, 1, 0, 1, 1),
        ("ticker", 1, 0, 0, 0, 0, 1),
    ]
    assert_rows(
        report_df,
        expected
        + [(feed.name, *[0] * 6) for feed in FEEDS if feed not in rows_by_feed],
    )
    assert [warehouse.feed_table(feed).read().count() for feed in rows_by_feed] == [
        4,
        1,
        1,
    ]


def test_upsert_replaces_entire_rows_without_rewriting_other_days(spark, notes):
    notes.upsert(
        create_notes_df(
            spark, (0, "old day"), (MINUTES_PER_DAY, "a"), (MINUTES_PER_DAY + 1, "b")
        )
    )
    paths_before = set(Path(notes.path, "day=2024-01-01").rglob("*"))
    for _ in range(2):
        notes.upsert(
            create_notes_df(
                spark, (MINUTES_PER_DAY + 1, "x"), (MINUTES_PER_DAY + 2, "y")
            )
        )
    assert_rows(
        notes.read(),
        create_notes_df(
            spark,
            (0, "old day"),
            (MINUTES_PER_DAY, "a"),
            (MINUTES_PER_DAY + 1, "x"),
            (MINUTES_PER_DAY + 2, "y"),
        ),
    )
    assert set(Path(notes.path, "day=2024-01-01").rglob("*")) == paths_before
    (rewritten_file,) = Path(notes.path).glob("day=2024-01-02/**/*.parquet")
    assert pq.read_table(rewritten_file)["note"].to_pylist() == ["a", "x", "y"]


def test_upsert_reports_action_per_row(spark, notes):
    notes.upsert(create_notes_df(spark, (1, "a"), (2, "b")))
    result_df = upsert_with_actions(notes, create_notes_df(spark, (2, "x"), (3, "y")))
    assert_rows(
        result_df.select("note", "action"),
        [("a", "kept"), ("x", "replaced"), ("y", "inserted")],
    )


def test_late_ticker_affects_its_row_and_next_five_only_if_close_changes(
    spark, tmp_path
):
    minutes = [
        0,
        1,
        2,
        4,
        5,
        3 * MINUTES_PER_DAY,
        3 * MINUTES_PER_DAY + 1,
        *range(9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY + 4),
    ]
    existing_rows = [
        ticker(offset, offset * 60_000 + 500, 100.0 + offset % 7) for offset in minutes
    ]
    late_rows = [
        ticker(-1, 3 * 60_000, 90.0),
        ticker(-2, 60_000, 90.0),
        ticker(-3, (9 * MINUTES_PER_DAY + 3) * 60_000 + 501, 90.0),
    ]
    volatility_table = Warehouse(spark, str(tmp_path)).minute_table("rolling_vol_5m")
    all_ticks_df = ticks(spark, TICKER, existing_rows + late_rows)
    volatility_table.upsert(rolling_vol_5m(ticks(spark, TICKER, existing_rows)))
    late_minutes = MinuteSet.of(ticks(spark, TICKER, late_rows))
    flagged_df = refresh_volatility(
        volatility_table, late_minutes.select(all_ticks_df), late_minutes
    ).flagged(volatility_table.read())
    assert_rows(flagged_df.drop("affected"), rolling_vol_5m(all_ticks_df))
    affected_minutes = [
        3,
        4,
        5,
        3 * MINUTES_PER_DAY,
        3 * MINUTES_PER_DAY + 1,
        9 * MINUTES_PER_DAY,
        9 * MINUTES_PER_DAY + 3,
    ]
    assert_rows(
        flagged_df.filter("affected").select("bucket_ms"),
        [(minute(offset),) for offset in affected_minutes],
    )


@pytest.mark.parametrize(
    "rows, symbol",
    [([(1, "a"), (1, "b")], "AAA"), ([(1, None)], "AAA"), ([(1, "a")], None)],
)
def test_constraint_violation_fails_upsert_and_leaves_table_unchanged(
    spark, notes, rows, symbol
):
    notes.upsert(create_notes_df(spark, (0, "stored")))
    with pytest.raises(Exception, match="Repeated key or missing required value"):
        notes.upsert(create_notes_df(spark, *rows, symbol=symbol))
    assert_rows(notes.read(), create_notes_df(spark, (0, "stored")))


def test_replace_can_delete_all_rows_in_day_partition(spark, notes):
    notes.upsert(create_notes_df(spark, (0, "only row"), (MINUTES_PER_DAY, "a")))
    notes.replace(
        MinuteSet.of(create_notes_df(spark, (0, ""), (MINUTES_PER_DAY + 1, ""))),
        create_notes_df(spark, (MINUTES_PER_DAY + 1, "b")),
    )
    assert_rows(
        notes.read(),
        create_notes_df(spark, (MINUTES_PER_DAY, "a"), (MINUTES_PER_DAY + 1, "b")),
    )


def test_lookback_finds_preceding_rows_across_gaps(spark, notes):
    dense_df = create_notes_df(
        spark,
        (0, "-"),
        (9 * MINUTES_PER_DAY, "-"),
        (9 * MINUTES_PER_DAY + 1, "a"),
        (9 * MINUTES_PER_DAY + 2, "b"),
        (9 * MINUTES_PER_DAY + 8, "c"),
    )
    sparse_df = create_notes_df(
        spark, (0, "-"), (1, "d"), (3 * MINUTES_PER_DAY, "e"), symbol="BBB"
    )
    notes.upsert(
        dense_df.union(sparse_df).union(
            create_notes_df(spark, (8 * MINUTES_PER_DAY, "-"), symbol="CCC")
        )
    )
    target_minutes = MinuteSet.of(
        create_notes_df(spark, (9 * MINUTES_PER_DAY + 5, "")),
        create_notes_df(spark, (9 * MINUTES_PER_DAY, ""), symbol="BBB"),
    )
    expected = [("a", True), ("b", True), ("c", False), ("d", True), ("e", True)]
    assert_rows(
        notes.around(target_minutes, before=2)[0].select("note", "settled"), expected
    )


@pytest.fixture
def days_read(monkeypatch):
    scanned_days = set()
    original_scan = MinuteTable._scan

    def record_scan(table, folders):
        scanned_days.update(folder[len("day=2024-") :][:5] for folder in folders)
        return original_scan(table, folders)

    monkeypatch.setattr(MinuteTable, "_scan", record_scan)
    return scanned_days


def test_lookback_and_lookahead_prune_partitions(spark, notes, days_read):
    notes.upsert(
        create_notes_df(
            spark,
            *(
                (day * MINUTES_PER_DAY + 600 + offset, f"{day}.{offset}")
                for day in range(9)
                for offset in range(5)
            ),
        )
    )
    notes.upsert(
        create_notes_df(spark, (8 * MINUTES_PER_DAY + 600, "first"), symbol="NEW")
    )
    context_df, _ = notes.around(
        MinuteSet.of(
            create_notes_df(spark, (8 * MINUTES_PER_DAY + 601, ""), symbol="NEW")
        ),
        before=29,
    )
    assert_rows(context_df.select("note"), [("first",)])
    assert days_read == {"01-09"}
    days_read.clear()
    context_df, _ = notes.around(
        MinuteSet.of(create_notes_df(spark, (2 * MINUTES_PER_DAY + 603, ""))),
        before=1,
        after=2,
    )
    assert_rows(context_df.select("note"), [("2.2",), ("2.3",), ("2.4",), ("3.0",)])
    assert days_read == {"01-02", "01-03", "01-04"}


def test_replace_does_not_rewrite_other_hour_partitions(spark, notes):
    notes.upsert(create_notes_df(spark, (0, "a"), (60, "b")))
    (first_hour_file,) = (
        file for file in notes.read().inputFiles() if "hour=00" in file
    )
    notes.replace(
        MinuteSet.of(create_notes_df(spark, (61, ""))),
        create_notes_df(spark, (61, "c")),
    )
    assert (
        first_hour_file in notes.read().inputFiles()
        and notes.read().count() == 3
        and notes.superseded() == []
    )


def test_replace_is_atomic_on_failure_at_any_step(spark, notes):
    unchanged_df = create_notes_df(spark, (0, "a"), (60, "b"))
    updates_df = create_notes_df(spark, (1, "new"))
    notes.upsert(unchanged_df.union(create_notes_df(spark, (1, "old"), (61, "gone"))))
    target_minutes = MinuteSet.of(create_notes_df(spark, (1, ""), (61, "")))
    for _ in inject_failure_at_each_step(
        notes, lambda: notes.replace(target_minutes, updates_df)
    ):
        actual = [row.note for row in sorted(notes.read().collect())]
        assert actual in (["a", "old", "b", "gone"], ["a", "new", "b"])
    assert_rows(notes.read(), unchanged_df.union(updates_df))
    for folder in notes.superseded():
        shutil.rmtree(folder)
    assert_rows(spark.read.parquet(notes.path).select(notes.columns), notes.read())


def test_compaction_preserves_rows_on_failure_at_any_step(spark, trades):
    rows = [
        trade(10 * n + day, day * DAY_MS + 9 - n, symbol="BA"[n % 2])
        for n in range(3)
        for day in range(3)
    ]
    for start in range(0, 9, 3):
        trades.insert_ignore(table(spark, TRADE.schema, rows[start : start + 3]))
    for _ in inject_failure_at_each_step(trades, lambda: trades.compact("2024-01-03")):
        assert_rows(trades.read(), rows)
    compacted_files = set(trades.read().inputFiles())
    trades.compact("2024-01-03")
    trades.insert_ignore(table(spark, TRADE.schema, rows))
    assert (
        list(trades.file_counts().values()) == [1, 1, 3]
        and set(trades.read().inputFiles()) == compacted_files
    )
    assert_rows(trades.read(), rows)


def test_compaction_runs_one_count_and_one_rewrite(spark, trades):
    rows = [
        trade(1, 0),
        trade(2, 0, None),
        trade(3, 0, recv_unix=None),
        trade(4, 0, recv_unix=-5.0),
    ]
    for row in rows:
        trades.insert_ignore(table(spark, TRADE.schema, [row, row, trade(None, 0)]))
    with measured(spark) as cost:
        trades.compact("2024-01-02")
    assert cost.stages == 4
    assert list(trades.file_counts().values()) == [1, 1]
    assert_rows(trades.read(), rows)


def test_compaction_reads_each_row_once_and_counts_from_parquet_footers(spark, trades):
    timestamps = [None, -5.0, *(minute(hour * 60) / 1000 for hour in (0, 9, 23))]
    rows = [
        trade(trade_id, 0, recv_unix=timestamps[trade_id % 5])
        for trade_id in range(200)
    ]
    for batch in (rows[:100], rows[100:]):
        trades.insert_ignore(
            table(spark, TRADE.schema, [*batch, *batch, trade(None, 0)])
        )
    n_files = trades.file_counts().total()
    conf_before = spark.conf.getAll
    with measured(spark) as cost:
        trades.compact("2024-01-02")
    assert cost.rows_read == len(rows) + n_files
    assert list(trades.file_counts().values()) == [1] * 4
    assert spark.conf.getAll == conf_before
    assert_rows(trades.read(), rows)


def test_row_counts_exclude_superseded_versions_and_empty_partitions(spark, tmp_path):
    notes = MinuteTable(spark, f"{tmp_path}/my notes", "note string")
    assert_rows(notes.row_counts(), [])
    notes.upsert(
        create_notes_df(
            spark,
            (0, "old"),
            (1, "kept"),
            (60, "gone"),
            (MINUTES_PER_DAY + 9 * 60, "last"),
        )
    )
    notes.replace(
        MinuteSet.of(create_notes_df(spark, (0, ""), (60, ""))),
        create_notes_df(spark, (0, "new")),
    )
    counts_df = notes.row_counts().selectExpr("string(day)", "hour", "n_rows")
    assert_rows(counts_df, [("2024-01-01", "00", 2), ("2024-01-02", "09", 1)])
    assert_rows(notes.row_counts([notes.partition_of(minute(60))]), [])


def test_compaction_splits_only_large_partitions_and_skips_compact_ones(
    spark, trades, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_FILE_ROWS", 10)
    monkeypatch.setattr(tables, "FILE_ROWS", 10)
    # (row count, file count) for each hour partition.
    partition_sizes = [(45, 6), (6, 2), (30, 2)]
    rows = [
        (n % n_files, trade(100 * hour + n, hour * HOUR_MS))
        for hour, (n_rows, n_files) in enumerate(partition_sizes)
        for n in range(n_rows)
    ]
    for batch_index in range(6):
        trades.append(
            table(
                spark,
                TRADE.schema,
                [row for file_index, row in rows if file_index == batch_index],
            )
        )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trades.compact("2024-01-02")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n_files_large, n_files_small, _ = trades.file_counts().values()
    assert 1 < n_files_large <= 5 and n_files_small == 1
    assert [folder.split("/")[-2] for folder in trades.superseded()] == [
        "hour=00",
        "hour=01",
    ]
    assert_rows(trades.read(), [row for _, row in rows])


@pytest.mark.parametrize("n_days", [2, 6])
def test_insert_appends_to_current_version_of_compacted_partition(
    spark, trades, n_days
):
    rows = [
        trade(10 * n + day, day * DAY_MS + 9 - n, symbol="BA"[n % 2])
        for n in range(4)
        for day in range(n_days)
    ]
    for batch in (rows[:n_days], rows[n_days : 2 * n_days]):
        trades.insert_ignore(table(spark, TRADE.schema, batch))
    trades.compact("2024-01-02")
    trades.insert_ignore(table(spark, TRADE.schema, rows))
    assert_rows(trades.read(), rows)
    for file in Path(trades.path).rglob("*.parquet"):
        assert pq.read_table(file)["symbol"].to_pylist() != ["B", "A"]


def test_commit_file_operations_do_not_scale_with_partition_count(
    spark, tmp_path, monkeypatch
):
    file_ops = []
    write_bytes = files.write_bytes
    remove_own = files.remove_own
    monkeypatch.delattr(files, "make_folder")
    monkeypatch.setattr(
        files, "write_bytes", lambda *args: file_ops.append(write_bytes(*args))
    )
    monkeypatch.setattr(
        files, "remove_own", lambda *args: file_ops.append(remove_own(*args))
    )
    notes = MinuteTable(spark, str(tmp_path), "note string")
    for note in ("old", "new"):
        notes.upsert(create_notes_df(spark, *((60 * hour, note) for hour in range(60))))
    assert len(file_ops) == 5
    assert_rows(notes.read().groupBy("note").count(), [("new", 60)])


def test_reader_snapshot_is_retained_until_grace_period_expires(
    spark, tmp_path, monkeypatch
):
    notes = MinuteTable(spark, str(tmp_path), "note string", grace_s=600)
    notes.upsert(create_notes_df(spark, (0, "old"), (60, "gone")))
    snapshot_df = notes.read()
    notes.upsert(create_notes_df(spark, (0, "new")))
    notes.replace(
        MinuteSet.of(create_notes_df(spark, (60, ""))), create_notes_df(spark)
    )
    assert_rows(snapshot_df, create_notes_df(spark, (0, "old"), (60, "gone")))
    assert len(notes.superseded()) == 2

    original_monotonic = time.monotonic
    monkeypatch.setattr(time, "monotonic", lambda: original_monotonic() + 600)
    notes.upsert(create_notes_df(spark, (MINUTES_PER_DAY, "elsewhere")))
    assert notes.superseded() == []


def test_version_containing_file_from_another_run_is_not_deleted(spark, tmp_path):
    trades = FeedTable(spark, str(tmp_path), TRADE, grace_s=0)
    trades.insert_ignore(table(spark, TRADE.schema, [trade(1, 0)]))
    simulate_restart()
    for trade_id in (2, 3):
        trades.insert_ignore(
            table(
                spark, TRADE.schema, [trade(trade_id, 0), trade(10 + trade_id, HOUR_MS)]
            )
        )
    trades.compact("2024-01-02")
    assert (
        trades.superseded() == [f"{tmp_path}/day=2024-01-01/hour=00/version=0"]
        and trades.read().count() == 5
    )


def test_write_is_visible_after_system_clock_moves_backward(spark, notes, monkeypatch):
    notes.upsert(create_notes_df(spark, (0, "old")))
    simulate_restart()
    monkeypatch.setattr(time, "time_ns", lambda: 10**18)
    notes.upsert(create_notes_df(spark, (0, "new")))
    assert_rows(notes.read(), create_notes_df(spark, (0, "new")))


def test_revising_late_minutes_rewrites_only_changed_partitions(spark, notes):
    notes.upsert(
        create_notes_df(
            spark, (0, "same"), (60, "old"), (120, "gone"), (MINUTES_PER_DAY, "last")
        )
    )
    files_before = set(notes.read().inputFiles())
    revised_df = create_notes_df(spark, (0, "same"), (60, "new"), (180, "added"))
    notes.revise(
        MinuteSet.of(revised_df, create_notes_df(spark, (120, ""))), revised_df
    )
    assert_rows(
        notes.read(),
        revised_df.union(create_notes_df(spark, (MINUTES_PER_DAY, "last"))),
    )
    assert [
        "hour=00" in file for file in files_before & set(notes.read().inputFiles())
    ] == [True, True]
