"""Tests for publishing tables to the catalog and querying them with plain Spark SQL."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.builders import minute, quote, table, trade, write_rows
from tests.compare import assert_rows
from tests.stops import simulate_restart, inject_failure_after
from tickloom.feeds import BOOK_TICKER, TRADE
from tickloom.functions.clock import DAY_MS
from tickloom.plans.compaction import compact_closed_days
from tickloom.plans.metrics import refresh_late_data
from tickloom.sources import files
from tickloom.sources.catalog import CatalogTable
from tickloom.sources.tables import MinuteSet
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.quotes import latest_quotes_table, stream_latest_quotes

ROWS = [trade(1, 0), trade(2, DAY_MS), trade(3, 5), trade(4, 2 * DAY_MS)]
SUBPROCESS_SCRIPT = """
import sys
from tickloom.runtime import build_session
from tickloom.sources.warehouse import Warehouse

warehouse = Warehouse(build_session({"spark.master": "local[2]"}), sys.argv[1])
warehouse.publish("market")
warehouse.tables()["trade"].compact("2024-01-03")
print(sorted(row.trade_id for row in warehouse.spark.sql("FROM market.trade SELECT trade_id").collect()))
"""


@pytest.fixture
def warehouse(spark, tmp_path):
    yield Warehouse(spark, f"{tmp_path}/it's 100% mine")
    spark.sql("DROP DATABASE IF EXISTS market CASCADE")


def insert(warehouse, *batches):
    for rows in batches:
        warehouse.feed_table(TRADE).insert_ignore(
            table(warehouse.spark, TRADE.schema, rows)
        )


def read_catalog_trades(spark):
    return spark.sql(f"SELECT {', '.join(TRADE.columns)} FROM market.trade")


def test_publish_registers_all_tables_with_full_schema_without_copying_data(
    spark, warehouse
):
    insert(warehouse, ROWS)
    data_files = set(Path(warehouse.root).rglob("*.parquet"))
    for _ in range(2):
        warehouse.publish("market")
    assert (
        len(spark.catalog.listTables("market"))
        - len(spark.catalog.listTables("default"))
        == 13
    )
    for name, warehouse_table in warehouse.tables().items():
        assert spark.table(f"market.{name}").dtypes == [
            *warehouse_table.scan().dtypes,
            ("hour", "string"),
        ]
    assert_rows(read_catalog_trades(spark), ROWS)
    spark.sql("DROP DATABASE market CASCADE")
    assert set(Path(warehouse.root).rglob("*.parquet")) == data_files


def test_catalog_reflects_refresh_while_existing_reader_keeps_its_snapshot(
    spark, warehouse
):
    warehouse.publish("market")
    refresh_late_data({TRADE: table(spark, TRADE.schema, ROWS[:2])}, warehouse)
    features_table = warehouse.minute_table("features_minute")
    counts_sql = "SELECT bucket_ms, n_trades FROM market.features_minute"
    assert_rows(spark.sql(counts_sql), [(minute(0), 1), (minute(1440), 1)])

    snapshot_df = features_table.read().select("bucket_ms", "n_trades")
    refresh_late_data({TRADE: table(spark, TRADE.schema, ROWS)}, warehouse)
    assert_rows(read_catalog_trades(spark), ROWS)
    assert_rows(
        spark.sql(counts_sql), [(minute(0), 2), (minute(1440), 1), (minute(2880), 1)]
    )
    assert_rows(snapshot_df, [(minute(0), 1), (minute(1440), 1)])
    features_table.replace(
        MinuteSet.of(features_table.read().filter("n_trades = 1")),
        features_table.read().limit(0),
    )
    assert_rows(spark.sql(counts_sql), [(minute(0), 2)])


def test_streaming_writes_update_catalog_tables(spark, warehouse, tmp_path):
    warehouse.publish("market")
    latest_quotes_table(warehouse).publish("market.latest_quotes")
    for update_id in (1, 2):
        write_rows(
            tmp_path / "quotes", BOOK_TICKER.schema, [quote(update_id, update_id)]
        )
        quotes = files.stream_files(spark, f"{tmp_path}/quotes", BOOK_TICKER.schema)
        stream_latest_quotes(quotes, warehouse).awaitTermination()
        for name in ("latest_quotes", "spreads"):
            assert_rows(
                spark.sql(f"SELECT order_book_update_id FROM market.{name}"),
                [(update_id,)],
            )


def test_no_duplicate_rows_after_compacting_files_from_previous_run(spark, warehouse):
    insert(warehouse, ROWS[:2], ROWS)
    warehouse.publish("market")
    simulate_restart()
    compact_closed_days(Warehouse(spark, warehouse.root, grace_s=0))
    assert (
        len(warehouse.feed_table(TRADE).superseded()) == 1
        and len(spark.table("market.trade").inputFiles()) == 3
    )
    insert(warehouse, [trade(5, 9)])
    assert_rows(read_catalog_trades(spark), [*ROWS, trade(5, 9)])


def test_day_filter_prunes_other_partitions(spark, warehouse):
    insert(warehouse, ROWS)
    warehouse.publish("market")
    for file in Path(warehouse.root).glob("trade/day=2024-01-0[13]/**/*.parquet"):
        file.write_text("deliberately spoilt for this test")
    assert_rows(
        spark.sql("SELECT trade_id FROM market.trade WHERE day = '2024-01-02'"), [(2,)]
    )


def test_next_write_syncs_catalog_after_interrupted_write(
    spark, warehouse, monkeypatch
):
    warehouse.publish("market")
    insert(warehouse, ROWS[:1])
    inject_failure_after(monkeypatch, files, "add_parquet")
    with pytest.raises(InterruptedError):
        insert(warehouse, ROWS)
    insert(warehouse, ROWS)
    assert_rows(read_catalog_trades(spark), ROWS)

    inject_failure_after(monkeypatch, files, "remove_own")
    with pytest.raises(InterruptedError):
        warehouse.feed_table(TRADE).compact("2024-01-03")
    assert_rows(read_catalog_trades(spark), ROWS)
    warehouse.feed_table(TRADE).compact("2024-01-03")
    assert len(spark.table("market.trade").inputFiles()) == 3


def test_retry_completes_interrupted_publish(spark, warehouse, monkeypatch):
    insert(warehouse, ROWS)
    inject_failure_after(monkeypatch, CatalogTable, "create")
    spark.sql(
        f"CREATE DATABASE market LOCATION '{Path(warehouse.root).parent}/database'"
    )
    with pytest.raises(InterruptedError):
        warehouse.feed_table(TRADE).publish("market.trade")
    warehouse.publish("market")
    assert_rows(read_catalog_trades(spark), ROWS)


def test_publish_rejects_conflicting_or_invalid_names(spark, warehouse, tmp_path):
    warehouse.publish("market")
    with pytest.raises(ValueError, match="taken by another table"):
        Warehouse(spark, f"{tmp_path}/other").publish("market")
    with pytest.raises(ValueError, match="only letters"):
        warehouse.publish("a.b")


def test_catalog_stays_valid_after_another_process_publishes_and_compacts(
    spark, warehouse
):
    insert(warehouse, ROWS[:2], ROWS)
    warehouse.publish("market")
    command = [sys.executable, "-c", SUBPROCESS_SCRIPT, warehouse.root]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout.splitlines()[-1]) == [1, 2, 3, 4]
    assert list(warehouse.feed_table(TRADE).file_counts().values()) == [1, 1, 1]
    assert_rows(read_catalog_trades(spark), ROWS)
    insert(warehouse, [trade(5, 9)])
    assert_rows(read_catalog_trades(spark), [*ROWS, trade(5, 9)])


def test_catalog_sync_picks_up_external_writes_and_lists_partitions_only_for_changed_tables(
    spark, warehouse, monkeypatch
):
    insert(warehouse, ROWS[:2])
    warehouse.publish("market")
    with monkeypatch.context() as other_catalog:
        other_catalog.setattr(CatalogTable, "exists", lambda _: False)
        insert(warehouse, ROWS)
        Warehouse(spark, warehouse.root, grace_s=0).feed_table(TRADE).compact(
            "2024-01-03"
        )
    listed_tables = []
    list_partitions = CatalogTable.partitions
    monkeypatch.setattr(
        CatalogTable,
        "partitions",
        lambda entry: listed_tables.append(entry.name) or list_partitions(entry),
    )
    for _ in range(2):
        warehouse.update_names()
        assert_rows(read_catalog_trades(spark), ROWS)
    insert(warehouse, [trade(5, 9)])
    assert listed_tables == ["market.trade"]


def test_table_published_during_write_is_detected_as_stale(
    spark, warehouse, monkeypatch
):
    def publish_then_write(*args, add_parquet=files.add_parquet):
        warehouse.publish("market")
        add_parquet(*args)

    monkeypatch.setattr(files, "add_parquet", publish_then_write)
    insert(warehouse, ROWS)
    warehouse.update_names()
    assert_rows(read_catalog_trades(spark), ROWS)
