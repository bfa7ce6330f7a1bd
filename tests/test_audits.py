"""Handwritten test cases for boundary conditions and statuses that random data rarely covers."""

import pytest

from tests.builders import START_MS, minute, quote, row, trade, write_rows
from tests.compare import assert_rows
from tickloom.feeds import AGG_TRADE, BOOK_TICKER, FEEDS, KLINES1, KLINES3, TRADE
from tickloom.functions.clock import DAY_MS
from tickloom.operators.series import IDS_PER_BLOCK
from tickloom.queries import market, quality


@pytest.fixture
def dataset(tmp_path):
    def write_dataset(rows_by_feed):
        for feed in FEEDS:
            write_rows(
                tmp_path / f"stage_{feed.name}.parquet",
                feed.schema,
                rows_by_feed.get(feed, []),
            )
        return str(tmp_path)

    return write_dataset


def candle(
    event_time,
    minute_index,
    prices=(1.0, 1.0, 1.0, 1.0),
    volume=1.0,
    n_trades=1,
    closed=True,
):
    ohlc = dict(zip(("open_price", "high_price", "low_price", "close_price"), prices))
    totals = {
        "base_asset_volume": volume,
        "number_of_trades": n_trades,
        "is_this_kline_closed": closed,
    }
    return row(
        KLINES1,
        0,
        event_time=event_time,
        kline_start_time=minute(minute_index),
        **ohlc,
        **totals,
    )


def test_reconcile_candles_with_trades_reports_each_status(spark, dataset):
    reported_totals = [(2.0 + 1e-10, 2), (None, 1), (2.0, 2), (0.0, 0), (1.0 + 1e-8, 1)]
    candles = [
        candle(i, i, volume=volume, n_trades=n)
        for i, (volume, n) in enumerate(reported_totals)
    ]
    candles += [
        candle(-1, 0, n_trades=7),
        candle(9, 0, n_trades=7, closed=False),
        candle(10, 9, closed=None),
    ]
    trade_times = [minute(0), minute(1) - 1, *map(minute, range(1, 5))]
    trades = [
        trade(trade_id, DAY_MS, trade_time=trade_time)
        for trade_id, trade_time in enumerate(trade_times)
    ]
    result = quality.reconcile_candles_with_trades(
        spark, dataset({KLINES1: candles, TRADE: trades})
    )
    statuses = ["match", "unknown", "missing_trades", "extra_trades", "volume_differs"]
    assert_rows(
        result.select("kline_start_time", "status"),
        zip(map(minute, range(5)), statuses),
    )


def test_reconcile_agg_trades_reports_each_status(spark, dataset):
    cases = [
        (1, 2, 100.0, 2.0 + 1e-10, "match"),
        (3, 4, None, 1.0, "missing_trades"),
        (1, 1, 100.0, None, "unknown"),
        (2, 3, 100.0, 9.0, "price_differs"),
        (1, 2, 100.0, 2.0 + 1e-8, "quantity_differs"),
        (2, 1, 100.0, 1.0, None),
    ]
    aggregates = [
        row(
            AGG_TRADE,
            0,
            aggregate_trade_id=n,
            first_trade_id=first_id,
            last_trade_id=last_id,
            price=price,
            quantity=quantity,
        )
        for n, (first_id, last_id, price, quantity, _) in enumerate(cases)
    ]
    trades = [
        trade(1, 0),
        trade(2, DAY_MS),
        trade(3, 0, 101.0),
        trade(4, 0, quantity=0.0),
    ]
    result = quality.reconcile_agg_trades(
        spark, dataset({AGG_TRADE: aggregates, TRADE: trades})
    )
    assert_rows(
        result.select("aggregate_trade_id", "status"),
        enumerate(case[-1] for case in cases[:-1]),
    )


def test_reconcile_candle_intervals_reports_each_status(spark, dataset):
    no_trades = {"prices": (50.0,) * 4, "volume": 0.0, "n_trades": 0}
    candles_1m = [
        candle(0, 0, **no_trades),
        candle(1, 1, (2.0, 5.0, 2.0, 4.0)),
        candle(2, 2, (4.0, 4.0, 1.0, 3.0)),
    ]
    candles_1m += [candle(i, i, **no_trades) for i in range(3, 11)] + [
        candle(11, 11, volume=None)
    ]
    candles_3m = [
        candle(0, 0, (2.0, 5.0, 1.0, 3.0), 2.0, 2),
        candle(3, 3, **no_trades),
        *(candle(i, i) for i in (6, 9, 12)),
    ]
    result = quality.reconcile_candle_intervals(
        spark, dataset({KLINES1: candles_1m, KLINES3: candles_3m})
    )
    expected = [
        (3, 2, "match"),
        (3, 50, "match"),
        (3, 50, "differs"),
        (2, 50, "incomplete"),
        (0, None, "incomplete"),
    ]
    assert_rows(result.select("n_minutes", "open_price", "status"), expected)


def test_sessions_split_on_three_second_gap_but_not_at_midnight(spark, dataset):
    trades = [trade(1, DAY_MS - 1000), trade(2, DAY_MS + 4999)]
    rows_by_feed = {TRADE: trades, BOOK_TICKER: [quote(1, DAY_MS + 1999, symbol=None)]}
    midnight = START_MS + DAY_MS
    expected = [
        (1, midnight - 1000, midnight + 1999, 2, 1, None),
        (2, midnight + 4999, midnight + 4999, 1, 1, 3000),
    ]
    assert_rows(quality.capture_sessions(spark, dataset(rows_by_feed)), expected)


def test_order_flow_counts_every_change_within_a_millisecond(spark, dataset):
    # A better bid of size 5 is added and removed; the original bid then grows by 2, and an ask of size 1 is removed.
    book_states = [
        (99.0, 101.0, 1.0),
        (100.0, 101.0, 5.0),
        (99.0, 101.0, 7.0),
        (99.0, 101.0, 9.0),
        (99.0, 102.0, 9.0),
    ]
    quotes = [
        quote(i * IDS_PER_BLOCK // 2, 5, *state) for i, state in enumerate(book_states)
    ]
    assert_rows(
        market.order_flow_imbalance(spark, dataset({BOOK_TICKER: quotes})),
        [("AAA", minute(0), 4, 3, 4.25)],
    )
