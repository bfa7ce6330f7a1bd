"""Trade history backfill tests using handwritten cases and a brute-force reference implementation."""

import math
import random
from functools import partial

from tests.builders import START_MS, row, table, trade
from tests.compare import assert_rows
from tests.stops import run_with_failure_at
from tickloom.feeds import AGG_TRADE, TRADE
from tickloom.operators.backfill import merge_trade_sources, recover_trades
from tickloom.plans.backfill import BackfilledHistory, backfill_trades


def agg_trade(agg_trade_id, first_id, last_id, quantity, price=100.0, offset_ms=0):
    ids = {
        "aggregate_trade_id": agg_trade_id,
        "first_trade_id": first_id,
        "last_trade_id": last_id,
    }
    return row(AGG_TRADE, offset_ms, price=price, quantity=quantity, **ids)


def test_backfill_uses_highest_priority_source_and_reports_missing_ids(spark, tmp_path):
    captured_rows = [
        trade(1, 1, maker=None),
        trade(2, 2, math.nan),
        trade(2, 3),
        trade(5, 5),
        trade(20, 20),
    ]
    secondary_rows = [
        trade(1, 0, 7.0, maker=True),
        trade(2, 9, 101.0),
        trade(3, 9, 0.0),
        trade(3, 10),
    ]
    aggregates = [
        agg_trade(8, 1, 3, 2.5, 102.0, offset_ms=30),
        agg_trade(9, 3, 3, 9.0),
        agg_trade(1, 3, 5, 9.0),
        agg_trade(2, 5, 6, 1.0 + 1e-12),
        agg_trade(3, 7, 7, 1.0, price=0.0),
        agg_trade(4, 9, 8, 1.0),
        agg_trade(5, None, 9, 1.0),
        agg_trade(6, -(2**63), 2**63 - 1, 99.0),
    ]
    trade_dfs = (
        table(spark, TRADE.schema, rows) for rows in (captured_rows, secondary_rows)
    )
    run_backfill = partial(
        backfill_trades,
        *trade_dfs,
        table(spark, AGG_TRADE.schema, aggregates),
        str(tmp_path)
    )
    assert run_with_failure_at(
        2, BackfilledHistory(spark, str(tmp_path)).trades, run_backfill
    )
    expected = [
        (1, 100, 1, None, START_MS + 1, "captured"),
        (2, 101, 1, False, START_MS + 9, "second"),
        (3, 102, 0.5, None, START_MS + 30, "aggregate"),
        (5, 100, 1, False, START_MS + 5, "captured"),
        (20, 100, 1, False, START_MS + 20, "captured"),
    ]
    for _ in range(2):
        history = run_backfill()
        assert_rows(history.trades.read().drop("symbol", "trade_time"), expected)
        assert_rows(
            history.missing.read().select("first_missing_id", "last_missing_id"),
            [(4, 4), (6, 19)],
        )


def test_recovery_matches_brute_force_search_across_id_ranges(spark):
    rng, quantities, id_ranges = random.Random(4), {}, []
    for start in (-(2**63), -350, 10**9, 2**63 - 700):
        captured_ids = (
            start + offset
            for offset in range(700)
            if rng.random() > (0.2 if offset < 99 else 0.004)
        )
        quantities |= {trade_id: rng.randrange(1, 9) / 4 for trade_id in captured_ids}
        first_ids = (start + rng.randrange(700) for _ in range(300))
        id_ranges += (
            (first_id, min(first_id + rng.choice([0, 1, 5, 40, 400]), start + 699))
            for first_id in first_ids
        )
    expected = {}
    for agg_trade_id, (first_id, last_id) in enumerate(id_ranges):
        missing_ids = [
            trade_id
            for trade_id in range(first_id, last_id + 1)
            if trade_id not in quantities
        ]
        remaining_quantity = (
            agg_trade_id
            + 1
            - sum(
                quantities.get(trade_id, 0) for trade_id in range(first_id, last_id + 1)
            )
        )
        if len(missing_ids) == 1 and remaining_quantity > 0:
            expected.setdefault(missing_ids[0], remaining_quantity)

    captured_df = table(
        spark,
        TRADE.schema,
        [
            trade(trade_id, 0, quantity=quantity)
            for trade_id, quantity in quantities.items()
        ],
    )
    aggregates = table(
        spark,
        AGG_TRADE.schema,
        [agg_trade(n, *bounds, n + 1.0) for n, bounds in enumerate(id_ranges)],
    )
    assert len(expected) > 20
    recovered_df = recover_trades(
        aggregates, merge_trade_sources(captured_df, captured_df.limit(0))
    )
    assert_rows(recovered_df.select("trade_id", "quantity"), expected.items())


def test_empty_inputs_produce_empty_tables(spark, tmp_path):
    trades = table(spark, TRADE.schema, [])
    aggregates = table(spark, AGG_TRADE.schema, [])
    history = backfill_trades(trades, trades, aggregates, str(tmp_path))
    assert history.trades.read().isEmpty() and history.missing.read().isEmpty()
