"""Check each SQL-expressible query against its SQL definition and, if it has one, its reference replay."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.replay import REPLAYS
from tickloom.operators import medians, series
from tickloom.queries.catalog import QUERIES
from tickloom.queries.definitions import QUERY_DEFINITIONS, build_definition_sql

# Queries that partition time or ID ranges into blocks, or have special handling for edge-case rows.
GAP_SENSITIVE_QUERIES = [
    "book_imbalance",
    "build_forward_feature_matrix",
    "capture_sessions",
    "crossed_quote_episodes",
    "daily_symbol_summary",
    "dense_minute_grid",
    "ewma_volatility",
    "forward_labels",
    "label_leakage_audit",
    "order_book_snapshots",
    "order_flow_imbalance",
    "reconcile_agg_trades",
    "reconcile_candle_intervals",
    "reconcile_candles_with_trades",
    "redelivery_report",
    "return_correlation_peers",
    "time_weighted_spread",
    "trade_markouts",
    "trades_with_quotes",
]


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, build_definition_sql(QUERY_DEFINITIONS[name])
    )
    if name in REPLAYS:
        assert_rows(result_df, REPLAYS[name](data_dir))


def check_selected(request, spark, data_dir):
    """Run the checks for all selected tests using the fixture concurrently, as one small query leaves cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in names}


@pytest.fixture(scope="module")
def sample_checks(request, spark, data_root):
    return check_selected(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    """Run the checks on edge-case data, forcing the query plans used for long series and large groups."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(medians, "MAX_DIRECT_VALUES", 0)
        patch.setattr(series, "MAX_UNBLOCKED_ROWS", 0)
        return check_selected(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_query_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", sorted({*GAP_SENSITIVE_QUERIES, *REPLAYS}))
def test_query_on_edge_case_data(awkward_checks, name):
    awkward_checks[name].result()
