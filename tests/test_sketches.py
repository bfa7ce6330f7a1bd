"""Check that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import run_sql
from tickloom.queries import market, quality
from tickloom.queries.definitions import build_definition_sql


@pytest.fixture(params=["sample", "awkward"])
def paired(request, spark, data_root, awkward_dir):
    """Return a function that pairs query rows with exact SQL reference rows, sorted by their leading key columns."""
    data_dir = awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"

    def pair_with_exact_rows(query, definition_name):
        exact_rows = run_sql(data_dir, build_definition_sql(definition_name)).fetchall()
        assert exact_rows
        return zip(
            sorted(query(spark, data_dir).collect()), sorted(exact_rows), strict=True
        )

    return pair_with_exact_rows


def assert_quantile(actual, values, probability):
    """Assert that `actual` occurs in `values` with a rank error of at most 0.1% of the value count, plus one."""
    values = sorted(values)
    value_tolerance = 1e-14 * abs(actual)
    min_rank = bisect_left(values, actual - value_tolerance) + 1
    max_rank = bisect_right(values, actual + value_tolerance)
    rank_tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def test_metric_quantiles(paired):
    for row, (metric, values) in paired(
        market.approx_metric_quantiles, "metric_values"
    ):
        assert row[:2] == (metric, len(values))
        for actual, probability in zip(row[2:], (0.01, 0.5, 0.99)):
            assert_quantile(actual, values, probability)


def test_feed_latency(paired):
    for row, (feed, hour, shifted, latencies) in paired(
        quality.approx_feed_latency, "feed_latencies"
    ):
        assert row[:6] == (
            feed,
            hour,
            len(latencies),
            shifted,
            min(latencies),
            max(latencies),
        )
        for actual, probability in zip(row[6:], (0.5, 0.95, 0.99)):
            assert_quantile(actual, latencies, probability)


def test_large_trades(paired):
    for row, (symbol, sizes) in paired(market.approx_large_trades, "trade_sizes"):
        assert_quantile(row.threshold_qty, sizes, 0.99)
        large_sizes = [size for size in sizes if size >= row.threshold_qty]
        assert (row.symbol, row.n, row.n_large) == (
            symbol,
            len(sizes),
            len(large_sizes),
        )
        assert (row.qty_sum, row.large_share) == pytest.approx(
            (sum(sizes), sum(large_sizes) / sum(sizes))
        )


def test_distinct_levels(paired):
    for row, exact_row in paired(market.approx_distinct_levels, "level_counts"):
        assert row[:4] == exact_row[:4]
        assert row.n_levels == pytest.approx(exact_row[4], rel=0.05, abs=2)
