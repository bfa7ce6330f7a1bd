"""Test that streaming results match their batch definitions regardless of batch boundaries, row order or failures."""

import math
import os
import random
from functools import partial
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import (
    generate_edge_case_rows,
    build_raw_frame,
    level,
    minute,
    quote,
    table,
    ticker,
    trade,
    write_rows,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.stops import (
    assert_injected_failure,
    inject_failure_after,
    run_with_failure_at,
    inject_failure_at_each_step,
)
from tickloom.cli import main
from tickloom.feeds import BOOK_TICKER, DEPTH, METRIC_FEEDS, TICKER, TRADE
from tickloom.functions.clock import DAY_MS
from tickloom.models.direction import DirectionModel
from tickloom.models.scaling import Scaling
from tickloom.plans import metrics as metric_plans
from tickloom.plans.load import load_feeds
from tickloom.plans.training import ModelFolder, scores_table
from tickloom.queries.definitions import build_definition_sql
from tickloom.queries.streams import stream_dedup_trades
from tickloom.runtime import shared_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.export import Manifest
from tickloom.sources.files import stream_files
from tickloom.sources.frames import FRAME_SCHEMA
from tickloom.sources.landing import read_landing_csv, parse_valid_records
from tickloom.sources.tables import FeedTable, MinuteTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import features, ingest, metrics, quotes, scoring, windows
from tickloom.streaming.deliveries import DeliveryBuffer


class StreamFixture:
    """A file-based streaming source, appended one file at a time, and a warehouse for the job under test."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "data"
        self.data = Dataset(spark, str(self.folder))
        self.warehouse = Warehouse(spark, str(base_dir / "tables"))

    def rows(self, feed, rows):
        write_rows(self.folder / f"stage_{feed.name}.parquet", feed.schema, rows)
        return self.data.staged_stream(feed)

    def frames(self, frames):
        write_rows(self.folder / "raw_frames.parquet", FRAME_SCHEMA, frames)
        return self.data.frame_stream()

    def check(self, result_df, definition_name):
        assert_matches_sql(
            result_df, self.data.folder, build_definition_sql(definition_name)
        )


@pytest.fixture
def source(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


def split_into_batches(rows, time_of):
    """Split rows into two time-ordered batches and a final batch of randomly sampled late arrivals."""
    rows = random.Random(0).sample(rows, len(rows))
    late_rows = rows[: len(rows) // 10]
    on_time_rows = sorted(rows[len(rows) // 10 :], key=time_of)
    split_index = len(on_time_rows) * 9 // 10
    return on_time_rows[:split_index], on_time_rows[split_index:], late_rows


def generate_edge_case_batches(feed):
    return split_into_batches(
        generate_edge_case_rows(feed, 400), time_of=lambda row: row[-2]
    )


@pytest.mark.parametrize(
    "feed, name, as_if_large",
    [
        (TRADE, "trade_totals", False),
        (DEPTH, "book_imbalance", False),
        (TICKER, "rolling_vol_5m", True),
    ],
)
def test_minute_metrics_match_sql_after_each_batch(
    source, monkeypatch, feed, name, as_if_large
):
    if as_if_large:
        monkeypatch.setattr("tickloom.operators.series.MAX_UNBLOCKED_ROWS", 0)
        monkeypatch.setattr("tickloom.sources.tables.MAX_UNINDEXED_BYTES", 0)
        monkeypatch.setattr("tickloom.runtime.MAX_BROADCAST_ROWS", 0)
    for batch in generate_edge_case_batches(feed):
        metrics.stream_minute_metrics(
            source.rows(feed, batch), feed, source.warehouse
        ).awaitTermination()
        source.check(metric_plans.summary_table(source.warehouse, feed).read(), name)


def test_forward_labels_match_sql_after_each_batch(source):
    for batch in generate_edge_case_batches(BOOK_TICKER):
        quotes.stream_forward_labels(
            source.rows(BOOK_TICKER, batch), source.warehouse
        ).awaitTermination()
        source.check(
            quotes.forward_labels_table(source.warehouse).read(), "forward_labels_30s"
        )


def test_quote_gaps_match_sql_after_each_batch(source):
    for batch in (
        *generate_edge_case_batches(BOOK_TICKER),
        [quote(1, 20 * DAY_MS, symbol=None)],
    ):
        quotes.stream_gaps(
            source.rows(BOOK_TICKER, batch), source.warehouse
        ).awaitTermination()
        source.check(quotes.GapMonitor(source.warehouse).read(), "quote_silences")


def test_latest_quote_is_retracted_when_earlier_duplicate_arrives(source):
    initial = [
        quote(1, 5000, bid=98.0),
        quote(2, 3 * DAY_MS),
        quote(1, 9000, symbol="BBB"),
        quote(1, 0, symbol="CCC"),
    ]
    earlier_duplicates = [quote(2, 1000), quote(1, 8000, bid=0.0, symbol="BBB")]
    for batch in (initial, earlier_duplicates):
        quotes.stream_latest_quotes(
            source.rows(BOOK_TICKER, batch), source.warehouse
        ).awaitTermination()
    latest_df = quotes.latest_quotes_table(source.warehouse).read()
    assert_rows(latest_df.select("symbol", "best_bid"), [("AAA", 98), ("CCC", 99)])


@pytest.mark.parametrize(
    "owner, name", [(FeedTable, "append"), (MinuteTable, "replace")]
)
def test_replayed_batch_deletes_emptied_minute(source, monkeypatch, owner, name):
    def start_query(stream):
        return metrics.stream_minute_metrics(stream, TICKER, source.warehouse)

    start_query(
        source.rows(
            TICKER, [ticker(day, day * DAY_MS, 100.0 + day) for day in range(1, 9)]
        )
    ).awaitTermination()
    inject_failure_after(monkeypatch, owner, name)
    stream = source.rows(TICKER, [ticker(2, 0, 50.0)])
    assert_injected_failure(start_query(stream))
    start_query(stream).awaitTermination()
    source.check(
        source.warehouse.minute_table("rolling_vol_5m").read(), "rolling_vol_5m"
    )


def test_dedup_writes_each_trade_exactly_once_on_replay(source, monkeypatch):
    trades = source.warehouse.feed_table(TRADE)
    ingest.stream_dedup(
        source.rows(TRADE, [trade(1, 9 * DAY_MS), trade(None, 0)]), trades
    ).awaitTermination()
    inject_failure_after(monkeypatch, FeedTable, "append")
    stream = source.rows(
        TRADE, [trade(1, 0, 7.0), trade(2, 0), trade(2, 0), trade(1, 0, symbol="aaa")]
    )
    assert_injected_failure(ingest.stream_dedup(stream, trades))
    ingest.stream_dedup(stream, trades).awaitTermination()
    assert_rows(
        trades.read(), [trade(1, 9 * DAY_MS), trade(2, 0), trade(1, 0, symbol="aaa")]
    )


def test_reads_file_with_old_modification_time(source):
    trades = source.warehouse.feed_table(TRADE)
    ingest.stream_dedup(source.rows(TRADE, [trade(1, 0)]), trades).awaitTermination()
    stream = source.rows(TRADE, [trade(1, 5), trade(2, 0)])
    os.utime(max(source.folder.rglob("part-*")), (1, 1))
    ingest.stream_dedup(stream, trades).awaitTermination()
    assert_rows(trades.read(), [trade(1, 0), trade(2, 0)])


def test_dedup_keeps_first_arrivals_in_single_batch(spark, awkward_dir):
    assert_matches_sql(
        stream_dedup_trades(spark, awkward_dir),
        awkward_dir,
        build_definition_sql("keyed_trade"),
    )


def test_capture_writes_each_record_exactly_once_on_replay(
    spark, source, tmp_path, monkeypatch
):
    landing_dir = f"{tmp_path}/landing"
    rows = [trade(1, 0), trade(1, 0), trade(2, 5)]
    # The truncated frame is synthetic test data.
    truncated_frame = ('{"stream":"a@trade","da', 0)
    ingest.capture_frames(
        source.frames([build_raw_frame(TRADE, rows[0]), truncated_frame]), landing_dir
    ).awaitTermination()
    inject_failure_after(monkeypatch, ingest, "write_landing_csv")
    stream = source.frames([build_raw_frame(TRADE, row) for row in rows[1:]])
    assert_injected_failure(ingest.capture_frames(stream, landing_dir))
    ingest.capture_frames(stream, landing_dir).awaitTermination()
    assert_rows(parse_valid_records(read_landing_csv(spark, landing_dir), TRADE), rows)


def test_late_data_refresh_recovers_from_failure_after_insert_or_during_write(
    spark, source, monkeypatch
):
    existing = {
        TICKER: [ticker(i, i * 60_000, 100.0 + i % 3) for i in range(0, 24, 2)],
        TRADE: [trade(1, 0)],
    }
    late = {
        TICKER: [ticker(5, 5 * 60_000, 120.0)],
        TRADE: [trade(2, 1), trade(1, 3 * 60_000)],
    }
    for feed in existing:
        source.rows(feed, existing[feed] + late[feed])
    for feed in (BOOK_TICKER, DEPTH):
        source.rows(feed, [])
    load_feeds(
        {feed: table(spark, feed.schema, rows) for feed, rows in existing.items()},
        source.warehouse,
    )
    metric_plans.build_metrics(source.warehouse)

    batches = {feed: table(spark, feed.schema, rows) for feed, rows in late.items()}
    inject_failure_after(monkeypatch, metric_plans, "load_feeds")
    with pytest.raises(InterruptedError):
        metric_plans.refresh_late_data(batches, source.warehouse)
    refresh = partial(metric_plans.refresh_late_data, batches, source.warehouse)
    for table_name, step in (
        ("minute_trades", 0),
        ("rolling_vol_5m", 2),
        ("features_minute", 1),
    ):
        assert run_with_failure_at(
            step, source.warehouse.minute_table(table_name), refresh
        )
    refreshed_df = refresh()
    source.check(refreshed_df.drop("is_new"), "features_minute")
    assert_rows(refreshed_df.filter("is_new").select("bucket_ms"), [(minute(5),)])


@pytest.fixture
def models(spark, source, tmp_path):
    """Save a model that predicts a price rise when bid size exceeds ask size, and return its folder."""
    scaling = Scaling(["depth_imb_top1"], [0.0], [0.5])
    model = DirectionModel(
        scaling, {"depth_imb_top1": 0.0}, [[-1.0], [0.0], [1.0]], [0.0] * 3
    )
    manifest = Manifest.of(features.feature_rows_table(source.warehouse).read(), 30)
    model_folder = ModelFolder(spark, f"{tmp_path}/model")
    model_folder.save(model, manifest)
    return model_folder


def test_features_and_scores_match_batch_results(source, models):
    row_counts = dict.fromkeys(METRIC_FEEDS, 120) | {BOOK_TICKER: 600}
    frames = [
        build_raw_frame(feed, row)
        for feed, n_rows in row_counts.items()
        for row in generate_edge_case_rows(feed, n_rows)
    ]
    feature_table = features.feature_rows_table(source.warehouse)
    for batch in split_into_batches(frames, time_of=lambda row: row[1]):
        scoring.stream_direction_scores(
            source.frames(batch), models, source.warehouse
        ).awaitTermination()
        source.check(feature_table.read(), "frame_feature_rows")
    assert_rows(
        scores_table(source.warehouse).read(),
        models.load_for(feature_table.read()).score(feature_table.read()),
    )


def test_late_frame_rewrites_only_changed_partitions(source, models):
    def run_query():
        scoring.stream_direction_scores(
            source.data.frame_stream(), models, source.warehouse
        ).awaitTermination()

    def take_snapshot(target_table):
        return set(target_table.read().inputFiles()), set(target_table.read().collect())

    # Eight minutes of quotes twice a day. The only trades are five days apart, so each is forward-filled a long way.
    timestamps = [
        half_day * DAY_MS // 2 + offset * 60_000
        for half_day in range(22)
        for offset in range(8)
    ]
    quote_rows = (
        quote(n, ts_ms + 9, 99.0 - n % 7, symbol=symbol)
        for n, ts_ms in enumerate(timestamps)
        for symbol in "AB"
    )
    history = [build_raw_frame(BOOK_TICKER, row) for row in quote_rows]
    source.frames(
        history
        + [
            build_raw_frame(TRADE, trade(day, day * DAY_MS, symbol="A"))
            for day in (0, 5)
        ]
    )
    run_query()
    feature_table = features.feature_rows_table(source.warehouse)
    snapshots = {
        target_table: take_snapshot(target_table)
        for target_table in (feature_table, source.warehouse.minute_table("spreads"))
    }

    late_trade = trade(99, 60_000, 120.0, symbol="A")
    late_quote = quote(-1, 8 * DAY_MS + 1, symbol="B")
    on_time_quote = quote(999, timestamps[-1] + 60_009, symbol="A")
    source.frames(
        [
            build_raw_frame(TRADE, late_trade),
            build_raw_frame(BOOK_TICKER, late_quote),
            build_raw_frame(BOOK_TICKER, on_time_quote),
        ]
    )
    for failing_table in (scores_table(source.warehouse), feature_table):
        assert run_with_failure_at(3, failing_table, run_query)
    run_query()
    source.check(feature_table.read(), "frame_feature_rows")
    assert_rows(
        scores_table(source.warehouse).read(),
        models.load_for(feature_table.read()).score(feature_table.read()),
    )
    for target_table, (old_files, old_rows) in snapshots.items():
        new_files, new_rows = take_snapshot(target_table)
        rewritten_partitions = {
            "/".join(file.split("/")[-4:-2]) for file in new_files - old_files
        }
        assert rewritten_partitions == {
            target_table.partition_of(row.bucket_ms) for row in new_rows ^ old_rows
        }
        assert len(rewritten_partitions) < 17


def generate_falling_quotes(start_minute, end_minute):
    """Return quote frames whose mid price falls every minute despite a larger bid size, contradicting the model."""
    rows = (
        quote(i, i * 60_000 + 20_000, 500.0 - i, 501.0 - i, 3.0)
        for i in range(start_minute, end_minute)
    )
    return [build_raw_frame(BOOK_TICKER, row) for row in rows]


def test_online_learner_scores_before_training_and_is_independent_of_batching(
    spark, models, tmp_path, monkeypatch
):
    single_batch, multi_batch = (
        StreamFixture(spark, tmp_path / name) for name in ("whole", "cut")
    )
    create_learner = partial(
        scoring.OnlineLearner, models=models, rate=0.05, step_minutes=2
    )
    baseline = create_learner(single_batch.warehouse)
    learner = create_learner(multi_batch.warehouse)
    monkeypatch.setattr(scoring, "MAX_JOINT_UPDATES", 3)
    scoring.stream_online_learning(
        single_batch.frames(generate_falling_quotes(0, 10)), baseline
    ).awaitTermination()
    for start_minute, end_minute in pairwise([0, 1, 4, 5, 8, 10]):
        stream = multi_batch.frames(generate_falling_quotes(start_minute, end_minute))
        if start_minute == 5:
            inject_failure_after(monkeypatch, scoring, "write_json")
            assert_injected_failure(scoring.stream_online_learning(stream, learner))
        scoring.stream_online_learning(stream, learner).awaitTermination()

    assert learner.state_after(4).model.coefficients == pytest.approx(
        baseline.state_after(0).model.coefficients
    )
    assert_rows(learner.read(), baseline.read())
    scores = learner.read().orderBy("bucket_ms").collect()
    assert [row.direction for row in scores] == [-1] * 7 + [None] * 3
    assert [row.model_version for row in scores] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert scores[-1].p_down > scores[4].p_down > scores[0].p_down


def test_small_batch_stays_within_job_limit_and_leaks_no_checkpoints(spark, source):
    def build_frames(ids):
        builders = {
            TRADE: trade,
            BOOK_TICKER: quote,
            TICKER: partial(ticker, price=9.0),
        }
        builders[DEPTH] = partial(level, side="bid", price=9.0, qty=1.0)
        return [
            build_raw_frame(feed, build(n, n * 20_000 + 1))
            for feed, build in builders.items()
            for n in ids
        ]

    def get_job_count_and_checkpoints():
        return spark._jsc.sc().dagScheduler().nextJobId(), set(
            Path(shared_folder(spark)).glob("*/rdd-*")
        )

    features.stream_feature_rows(
        source.frames(build_frames(range(800))), source.warehouse
    ).awaitTermination()
    jobs_before, checkpoints_before = get_job_count_and_checkpoints()
    features.stream_feature_rows(
        source.frames(build_frames(range(800, 813))), source.warehouse
    ).awaitTermination()
    jobs_after, checkpoints_after = get_job_count_and_checkpoints()
    assert checkpoints_after <= checkpoints_before
    source.check(
        features.feature_rows_table(source.warehouse).read(), "frame_feature_rows"
    )
    assert jobs_after - jobs_before <= 65


def test_minute_trades_recover_from_failure_at_each_write_step(source):
    def run_query():
        metrics.stream_minute_metrics(
            source.data.staged_stream(TRADE), TRADE, source.warehouse
        ).awaitTermination()

    minute_table = source.warehouse.minute_table("minute_trades")
    source.rows(TRADE, [trade(i, i * 60_000) for i in range(11)])
    run_query()
    source.rows(TRADE, [trade(11, 10 * 60_000)])
    for _ in inject_failure_at_each_step(minute_table, run_query):
        assert minute_table.read().count() == 11
    source.check(minute_table.read(), "trade_totals")


def test_latest_quotes_recover_from_failure_at_each_write_step(source):
    def run_query():
        quotes.stream_latest_quotes(
            source.data.staged_stream(BOOK_TICKER), source.warehouse
        ).awaitTermination()

    latest_table = quotes.latest_quotes_table(source.warehouse)
    source.rows(
        BOOK_TICKER,
        [quote(i, i * 60_000, symbol=symbol) for symbol in "ABC" for i in (1, 2, 3)],
    )
    run_query()
    source.rows(
        BOOK_TICKER, [quote(4, 4 * 60_000, symbol="A"), quote(4, 0, symbol="B")]
    )
    for _ in inject_failure_at_each_step(latest_table, run_query):
        assert latest_table.read().count() == 3
    source.check(latest_table.read(), "latest_quotes")


def test_windows_close_once_and_route_late_trades_to_late_table(source, monkeypatch):
    deliveries = [
        [trade(1, 0), trade(2, 179_999, symbol="B")],
        [
            trade(3, 59_999, 103.0, 2.0),
            trade(4, 180_000, symbol="B"),
            trade(9, 900_000, 0.0),
            trade(1, 900_000),
        ],
        [
            trade(5, 30_000),
            trade(6, 1, symbol="C"),
            trade(7, 60_000),
            trade(3, 5),
            trade(9, 5),
            trade(8, 240_000),
        ],
    ]
    trade_windows = windows.TradeWindows(source.warehouse)
    for batch_no, delivery in enumerate(deliveries):
        stream = source.rows(TRADE, delivery)
        if batch_no == 2:
            inject_failure_after(monkeypatch, windows, "write_json")
            assert_injected_failure(windows.stream_trade_windows(stream, trade_windows))
        windows.stream_trade_windows(stream, trade_windows).awaitTermination()

    columns = "symbol", "bucket_ms", "n_trades", "vwap", "n_late", "closed_batch"
    closed_rows = [
        ("AAA", minute(0), 2, 102, 1, 1),
        ("C", minute(0), 0, None, 1, 1),
        ("AAA", minute(1), 1, 100, 0, 2),
    ]
    assert_rows(trade_windows.read().select(*columns), closed_rows)
    assert_rows(trade_windows.late.read(), deliveries[2][:2])
    for _ in range(2):
        trade_windows.finish()
    open_rows = [
        (symbol, minute(offset), 1, 100, 0, None)
        for symbol, offset in (("B", 2), ("B", 3), ("AAA", 4))
    ]
    assert_rows(trade_windows.read().select(*columns), closed_rows + open_rows)


def reference_windows(deliveries):
    """Process deliveries in order and yield each window's trade count, volume, late count and closing batch number."""
    seen_keys = set()
    trades_by_window = {}
    arrivals = []
    for batch_no, rows in sorted(deliveries.items()):
        for row in (
            dict(zip(TRADE.columns, values))
            for values in sorted(rows, key=lambda values: values[-2])
        ):
            is_new = (row["symbol"], row["trade_id"]) not in seen_keys
            seen_keys.add((row["symbol"], row["trade_id"]))
            if is_new and row["price"] > 0:
                arrivals.append((batch_no, ts_ms := round(row["recv_unix"] * 1000)))
                trades_by_window.setdefault(
                    (row["symbol"], ts_ms // 60_000 * 60_000), []
                ).append((batch_no, row["quantity"]))
    for (symbol, window_start), trades in trades_by_window.items():
        closed_batch = next(
            (
                batch_no
                for batch_no, ts_ms in arrivals
                if ts_ms >= window_start + 180_000
            ),
            None,
        )
        on_time_qtys = [
            quantity
            for batch_no, quantity in trades
            if closed_batch is None or batch_no <= closed_batch
        ]
        yield symbol, window_start, len(on_time_qtys), sum(on_time_qtys), len(
            trades
        ) - len(on_time_qtys), closed_batch


def generate_deliveries(n_deliveries):
    rng, deliveries = random.Random(6), {}
    for i in range(n_deliveries):
        timestamps = (
            i * 90_000 + rng.randrange(90_000) - rng.choice([0, 0, 0, 200_000, 600_000])
            for _ in range(15)
        )
        prices = [0.0] + [9.0] * 9
        rows = [
            trade(
                rng.randrange(99),
                ts_ms,
                rng.choice(prices),
                ts_ms % 7 + 1.0,
                symbol=rng.choice("AB"),
            )
            for ts_ms in timestamps
        ]
        deliveries[3 * i] = rows
    return deliveries


def create_delivery_stream(
    spark, input_dir, deliveries, rows_per_file, files_per_batch
):
    schema = f"batch_no bigint, {TRADE.schema}"
    numbered_rows = [
        (batch_no, *row) for batch_no, rows in deliveries.items() for row in rows
    ]
    for start in range(0, len(numbered_rows), rows_per_file):
        write_rows(input_dir, schema, numbered_rows[start : start + rows_per_file])
        os.utime(max(input_dir.iterdir()), (start, start))
    return stream_files(spark, str(input_dir), schema, files_per_batch=files_per_batch)


def test_windows_handle_split_deliveries_and_recover_from_failures(
    spark, source, monkeypatch
):
    deliveries = generate_deliveries(4)
    trade_windows = windows.TradeWindows(source.warehouse)
    # This delivery's last row is an earlier duplicate of its first, in a window that the first row would close.
    deliveries[3] = [
        trade(500, 900_000),
        trade(501, 200_000),
        *deliveries[3],
        *deliveries[3],
        trade(500, 7),
    ]
    stream = create_delivery_stream(
        spark, source.folder, deliveries, rows_per_file=18, files_per_batch=1
    )

    def run_query():
        windows.stream_trade_windows(stream, trade_windows).awaitTermination()

    buffer_target = SimpleNamespace(path=trade_windows.deliveries.folder)
    for step in (1, 3, 6, 8):
        assert run_with_failure_at(step, buffer_target, run_query)
    run_query()
    inject_failure_after(monkeypatch, windows, "write_json")
    with pytest.raises(InterruptedError):
        trade_windows.finish()
    trade_windows.finish()
    actual_df = trade_windows.read().select(
        "symbol", "bucket_ms", "n_trades", "qty_sum", "n_late", "closed_batch"
    )
    assert_rows(actual_df, reference_windows(deliveries))


def test_cli_streams_numbered_deliveries(spark, source, tmp_path):
    deliveries = generate_deliveries(4)
    create_delivery_stream(
        spark, source.folder, deliveries, rows_per_file=25, files_per_batch=None
    )
    main(
        [
            "stream",
            "windows",
            "--root",
            str(tmp_path),
            "--frames",
            str(source.folder),
            "--numbered",
            "--end",
        ]
    )
    actual_df = windows.TradeWindows(
        Warehouse(spark, f"{tmp_path}/live/windows")
    ).read()
    assert_rows(
        actual_df.drop("vwap", "first_ts_ms", "last_ts_ms"),
        reference_windows(deliveries),
    )


def test_buffer_emits_only_complete_deliveries_and_is_empty_after_flush(
    spark, tmp_path
):
    emitted = {}
    buffer = DeliveryBuffer(
        spark,
        str(tmp_path),
        lambda df, n: emitted.update({n: {row.id for row in df.collect()}}),
    )
    batches = [
        [],
        [(1, 0)],
        [(1, 1), (None, 2)],
        [(1, 3), (2, 4), (5, 5)],
        [],
        [(5, 6)],
    ]
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        buffer.take(
            table(spark, "batch_no bigint, id bigint", batches[batch_id]), batch_id
        )
    assert list(filter(None, emitted.values())) == [{0, 1, 2, 3, 4}]
    for _ in range(2):
        buffer.flush()
    assert list(filter(None, emitted.values())) == [{0, 1, 2, 3, 4}, {5, 6}] and list(
        emitted
    ) == list(range(len(emitted)))
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("per_batch", [1, 4, 10])
def test_windows_are_independent_of_micro_batch_size(spark, source, per_batch):
    deliveries = generate_deliveries(10)
    trade_windows = windows.TradeWindows(source.warehouse)
    stream = create_delivery_stream(
        spark, source.folder, deliveries, rows_per_file=15, files_per_batch=per_batch
    )
    windows.stream_trade_windows(stream, trade_windows).awaitTermination()
    trade_windows.deliveries.flush()

    expected = list(reference_windows(deliveries))
    open_df = (
        trade_windows.open.read()
        .filter(f"batch_id = {math.ceil(9 / per_batch)}")
        .select("symbol", "bucket_ms")
    )
    assert_rows(open_df, [row[:2] for row in expected if row[-1] is None])
    for file in Path(trade_windows.seen.path).rglob("*.parquet"):
        file.write_text(
            "deliberately spoilt, as closing a minute must not need the trades"
        )
    trade_windows.finish()
    assert_rows(
        trade_windows.read().select(
            "symbol", "bucket_ms", "n_trades", "qty_sum", "n_late", "closed_batch"
        ),
        expected,
    )
