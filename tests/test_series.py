"""Compare block-partitioned operators with sequential reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import START_MS, level, minute, quote, table, ticks, trade
from tests.compare import assert_rows
from tickloom.feeds import BOOK_TICKER, DEPTH, TRADE
from tickloom.operators import medians, quality, ranges
from tickloom.operators.book import order_book_snapshots
from tickloom.operators.peers import correlation_peers
from tickloom.operators.series import (
    SeriesSpec,
    forward_fill,
    running_max,
    running_sum,
    with_lookback,
)

UNBLOCKED_SERIES = SeriesSpec(position="at", block_width=None)


@pytest.fixture(scope="module")
def sparse(spark):
    rng = random.Random(2)
    positions = {
        "dense": range(-60, 60),
        "sparse": rng.sample(range(-500, 500), 40),
        "single": [3],
    }
    rows = [
        (symbol, pos, rng.choice([None, None, pos]))
        for symbol, series in positions.items()
        for pos in series
    ]
    return table(spark, "symbol string, at bigint, x bigint", rows)


@pytest.mark.parametrize("block_width, lookback", [(1, 3), (7, 1), (7, 20), (64, 5)])
def test_blocked_lookback_matches_single_window_per_series(
    sparse, block_width, lookback
):
    def build_columns(window):
        frame = window.rowsBetween(-lookback, 0)
        return {
            "oldest": F.lag("at", lookback).over(window),
            "total": F.sum("x").over(frame),
        }

    blocked_df = with_lookback(
        sparse,
        lookback,
        build_columns,
        SeriesSpec(position="at", block_width=block_width),
    )
    assert_rows(
        blocked_df, with_lookback(sparse, lookback, build_columns, UNBLOCKED_SERIES)
    )


@pytest.mark.parametrize("operator", [forward_fill, running_sum, running_max])
@pytest.mark.parametrize("block_width", [1, 16])
def test_running_values_propagate_across_empty_blocks(sparse, operator, block_width):
    assert_rows(
        operator(sparse, ["x"], SeriesSpec(position="at", block_width=block_width)),
        operator(sparse, ["x"], UNBLOCKED_SERIES),
    )


def test_clamped_medians_are_exact(spark, monkeypatch):
    monkeypatch.setattr(medians, "MAX_DIRECT_VALUES", 0)
    rng = random.Random(3)
    groups = {
        f"random {n}": [rng.lognormvariate(0, 3) for _ in range(n)]
        for n in (1, 2, 141, 142, 143, 5001, 20_000)
    }
    groups |= {
        "two halves": [1.0] * 3000 + [9.0] * 3000,
        "constant": [4.0] * 999,
        "ascending": list(range(4000)),
    }
    df = table(
        spark,
        "name string, value double",
        [(name, x) for name, xs in groups.items() for x in [*xs, None]],
    )
    actual_df = medians.exact_medians(df.repartition(7), ["name"], 20_000)
    assert_rows(
        actual_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_cells_cover_range_without_gaps_or_overlaps(spark, bits):
    rng = random.Random(4)
    intervals = {
        (first, first + width) for first in range(-18, 18) for width in range(0, 70, 3)
    }
    intervals |= {
        tuple(sorted(rng.randrange(-(2**62), 2**62) for _ in range(2)))
        for _ in range(20)
    }
    min_long, max_long = -(2**63), 2**63 - 1
    intervals |= {
        (min_long, max_long),
        (max_long, max_long),
        (max_long - 39, max_long),
        (min_long, min_long + 2),
        (0, 2**48 - 1),
    }
    cells = defaultdict(list)
    for row in ranges.covering_cells(
        table(spark, "a bigint, z bigint", intervals), "a", "z", bits
    ).collect():
        cells[row.a, row.z].append(
            (row.cell << row.level * bits, row.cell + 1 << row.level * bits)
        )
    assert set(cells) == intervals
    for (first, last), cell_bounds in cells.items():
        starts, ends = zip(*sorted(cell_bounds))
        assert (*starts, last + 1) == (first, *ends)
        assert len(cell_bounds) <= 2**bits * 2 * (
            ranges.top_level(last - first + 1, bits) + 1
        )


def test_detects_id_gaps_spanning_multiple_blocks(spark):
    ids = [1, 2, 2, 2**18 - 1, 2**18, 10**12]
    gaps_df = quality.trade_id_gaps(
        table(spark, TRADE.schema, [trade(n, 100 - i) for i, n in enumerate(ids)])
    )
    assert_rows(
        gaps_df.drop("symbol"),
        [
            (3, 2**18 - 2, 2**18 - 4, START_MS + 98, START_MS + 97),
            (2**18 + 1, 10**12 - 1, 10**12 - 2**18 - 1, START_MS + 96, START_MS + 95),
        ],
    )


def test_crossed_quote_episodes_span_id_blocks_within_one_millisecond(spark):
    asks = [98.0, 98.0, 99.0, 101.0, 97.0, 98.0, 98.0, 101.0, 98.0]
    rows = [
        quote(n * quality.IDS_PER_BLOCK // 2, 5, 99.0, ask)
        for n, ask in enumerate(asks)
    ]
    episodes_df = quality.crossed_quote_episodes(ticks(spark, BOOK_TICKER, rows))
    assert_rows(
        episodes_df.select(
            F.col("first_update_id") / quality.IDS_PER_BLOCK, "n_quotes", "end_ts_ms"
        ),
        [(0, 2, START_MS + 5), (2, 3, START_MS + 5), (4, 1, None)],
    )


def test_order_book_snapshots_match_sequential_replay(spark):
    rng, rows, expected = random.Random(5), [], []
    book, mid_price = {"bid": {}, "ask": {}}, 1000
    for t in sorted(rng.sample(range(300), 120) + rng.sample(range(300, 600_000), 60)):
        mid_price += rng.choice([-1, 0, 0, 1, 1, -1, 9, -9])
        for offset in sorted(
            rng.choices(range(0, 60_000, 20_000), k=rng.randrange(1, 9))
        ):
            side, opposite = rng.choice([("bid", "ask"), ("ask", "bid")])
            sign = 1 if side == "bid" else -1
            price, qty = float(mid_price - sign * rng.randrange(25)), float(
                rng.randrange(4)
            )
            rows.append(level(len(rows), t * 60_000 + offset, side, price, qty))
            book[side][price] = qty
            if qty:
                book[opposite] = {
                    resting: size
                    for resting, size in book[opposite].items()
                    if sign * (resting - price) > 0
                }
        for side, levels in book.items():
            top_levels = sorted(
                (item for item in levels.items() if item[1]), reverse=side == "bid"
            )[:5]
            expected += [
                ("AAA", minute(t), side, rank, *item)
                for rank, item in enumerate(top_levels, start=1)
            ]
    assert_rows(order_book_snapshots(table(spark, DEPTH.schema, rows)), expected)


def test_correlation_peers_match_brute_force_across_tiles_and_days(spark):
    rng = random.Random(6)
    minutes = sorted(rng.sample(range(5000), 40))
    market_returns = {t: rng.gauss(0, 1e-3) for t in minutes}
    series = {
        f"S{n}": {
            t: rng.uniform(-1, 2) * market_returns[t] + rng.gauss(0, 1e-3)
            for t in rng.sample(minutes, 6 + 3 * n)
        }
        for n in range(11)
    }
    series |= {
        "flat": dict.fromkeys(minutes, 0.0),
        "steady": dict.fromkeys(minutes, 0.013),
        "twin": series["S10"],
    }

    expected = []
    for symbol, returns in series.items():
        peers = []
        for peer, peer_returns in series.items():
            x, y = (
                [values[t] for t in returns.keys() & peer_returns.keys()]
                for values in (returns, peer_returns)
            )
            if (
                peer != symbol
                and len(x) >= 5
                and min(statistics.pstdev(x), statistics.pstdev(y)) > 1e-12
            ):
                peers.append((peer, len(x), statistics.correlation(x, y)))
        peers.sort(key=lambda peer_row: (-round(peer_row[2], 9), peer_row[0]))
        expected += [
            (symbol, rank, *peer_row)
            for rank, peer_row in enumerate(peers[:5], start=1)
        ]
    assert any(math.isclose(row[-1], 1) for row in expected)

    rows = [
        (symbol, minute(t), ret)
        for symbol, values in series.items()
        for t, ret in values.items()
    ]
    returns_df = table(spark, "symbol string, bucket_ms bigint, ret double", rows)
    assert_rows(correlation_peers(returns_df, tile_size=3), expected)
