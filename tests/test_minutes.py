"""Tests for minute metrics, labels and features against hand-computed results."""

import csv
import json
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import (
    START_MS,
    level,
    minute,
    quote,
    table,
    ticker,
    ticks,
    trade,
    write_rows,
)
from tests.compare import assert_rows
from tests.costs import measured
from tickloom.feeds import BOOK_TICKER, DEPTH, METRIC_FEEDS, TICKER, TRADE
from tickloom.functions.rolling import realized_vol, rolling_zscore
from tickloom.operators import labels, minutes
from tickloom.operators.features import FEATURES, impute
from tickloom.operators.series import SeriesSpec
from tickloom.plans.features import build_features, export_features
from tickloom.plans.load import load_feeds, staged_batches
from tickloom.plans.metrics import build_metrics
from tickloom.sources.dataset import Dataset
from tickloom.sources.warehouse import Warehouse

TRADES = [
    trade(1, 1000, 100.0, 1.0, maker=False),
    trade(2, 2000, 102.0, 3.0, maker=True),
    trade(2, 2500, 999.0, 9.0, maker=True),
    trade(3, 3000, 0.0, 5.0),
    trade(3, 3500, 100.0, 5.0),
    trade(4, 59_999, 101.0, 0.0),
    trade(5, 60_000, 104.0, 2.0, maker=None),
]
QUOTES = [
    quote(1, 0, 99.0, 101.0),
    quote(2, 30_000, 100.0, 102.0),
    quote(3, 45_000, 100.0, 106.0),
    quote(4, 45_000, 101.0, 103.0, bid_qty=3.0),
    quote(5, 50_000, 0.0, 103.0),
    quote(6, 70_000, 105.0, 104.0),
    quote(7, 120_000, 100.0, 102.0),
    quote(8, 190_000, 100.0, 100.0, bid_qty=0.0, ask_qty=0.0),
]
LEVELS = [
    level(1, 57_000, "bid", 99.0, 9.0),
    level(2, 57_001, "bid", 99.0, 3.0),
    level(3, 58_000, "ask", 101.0, 1.0),
    level(4, 59_000, "ask", 101.0, 0.0),
    level(5, 600_000, "bid", -1.0, 2.0),
]
CLOSES = {0: 100.0, 1: 110.0, 3: 99.0, 4: 99.0, 5: 99.0, 6: 99.0, 7: 99.0}
TICKERS = [ticker(offset, offset * 60_000, price) for offset, price in CLOSES.items()]


def create_dataset(spark, data_dir, feed_rows):
    for feed, rows in zip(METRIC_FEEDS, feed_rows):
        write_rows(data_dir / f"stage_{feed.name}.parquet", feed.schema, rows)
    return Dataset(spark, str(data_dir))


@pytest.fixture
def data(spark, tmp_path):
    return create_dataset(spark, tmp_path, (TRADES, QUOTES, LEVELS, TICKERS))


def test_minute_trades_excludes_duplicate_and_invalid_trades(spark):
    assert_rows(
        minutes.minute_trades(ticks(spark, TRADE, TRADES)),
        [
            ("AAA", minute(0), 2, 4, 101.5, START_MS + 1000, START_MS + 2000, 1, 3),
            ("AAA", minute(1), 1, 2, 104, minute(1), minute(1), 0, 0),
        ],
    )


def test_closing_quotes_and_horizon_bounds(spark):
    assert_rows(
        labels.horizon_mid(ticks(spark, BOOK_TICKER, QUOTES)).select(
            "bucket_ms", "spread", "mid", "horizon_mid"
        ),
        [
            (minute(0), 2, 102, 101),
            (minute(1), None, None, 104.5),
            (minute(2), 2, 101, None),
            (minute(3), 0, 100, 100),
        ],
    )


@pytest.mark.parametrize(
    "horizon_s, anchor, expected",
    [
        (30, "bucket_start", [(0, 101, -1), (3, 100, 0)]),
        (30, "bucket_end", [(0, 104.5, 1), (2, 100, -1)]),
        (60, "bucket_end", [(0, 101, -1), (2, 100, -1)]),
        (69, "bucket_start", [(0, 102, 0), (3, 100, 0)]),
        (70, "bucket_start", [(0, 104.5, 1), (2, 100, -1), (3, 100, 0)]),
    ],
)
def test_labels_for_each_anchor_and_horizon(spark, horizon_s, anchor, expected):
    labels_df = labels.direction_labels(
        ticks(spark, BOOK_TICKER, QUOTES), horizon_s, anchor
    )
    assert_rows(
        labels_df.drop("symbol", "mid"),
        [(minute(offset), mid, label) for offset, mid, label in expected],
    )


@pytest.mark.parametrize("horizon_s, anchor", [(0, "bucket_end"), (30, "middle")])
def test_invalid_horizon_or_anchor_raises_value_error(horizon_s, anchor):
    with pytest.raises(ValueError):
        labels.horizon_span(horizon_s, anchor)


def test_imbalance_covers_the_last_active_second(spark):
    assert_rows(
        minutes.book_imbalance(ticks(spark, DEPTH, LEVELS)),
        [
            ("AAA", minute(0), 3, 1, 0.5, START_MS + 58_000),
            ("AAA", minute(10), 2, 0, 1, minute(10)),
        ],
    )


def test_volatility_uses_row_based_window(spark):
    returns = [None, 0.1, -0.1, 0, 0, 0, 0]
    volatility = [None, 0.1, 0.1, 0.2 / 3, 0.05, 0.04, 0.02]
    assert_rows(
        minutes.rolling_vol_5m(ticks(spark, TICKER, TICKERS)).select(
            "bucket_ms", "ret", "vol5m"
        ),
        zip(map(minute, CLOSES), returns, volatility),
    )


@pytest.mark.parametrize(
    "statistic, rows, values, expected",
    [
        (realized_vol, 3, [None, 1, 2, 3], [None, None, None, math.sqrt(2 / 3)]),
        (rolling_zscore, 30, [1, 2, None, 3, 4, 5], [None] * 5 + [math.sqrt(2)]),
        (rolling_zscore, 30, [0.1] * 6 + [0.3 - 0.2], [None] * 7),
        (rolling_zscore, 30, [0] * 6, [None] * 6),
    ],
)
def test_rolling_statistics_require_min_observations_and_variance(
    spark, statistic, rows, values, expected
):
    series_df = table(
        spark,
        "symbol string, at bigint, x double",
        [("AAA", i, x) for i, x in enumerate(values)],
    )
    result_df = series_df.select(
        "at", statistic(F.col("x"), Window.partitionBy("symbol").orderBy("at"), rows)
    )
    assert_rows(result_df, enumerate(expected))


def test_impute_computes_median_after_forward_fill(spark):
    values = {"AAA": [None, 1, None, None], "BBB": [3, 10, 20]}
    rows = [
        (symbol, minute(i), x, None)
        for symbol, series in values.items()
        for i, x in enumerate(series)
    ]
    imputed_df = impute(
        table(spark, "symbol string, bucket_ms bigint, x double, never double", rows),
        ["x", "never"],
    )
    assert_rows(
        imputed_df,
        [(*row[:2], x, None) for row, x in zip(rows, [2, 1, 1, 1, 3, 10, 20])],
    )


def test_impute_detects_columns_with_nulls_without_extra_scan(spark):
    rows = [("AAA", minute(i), x, None) for i, x in enumerate([1.0, None, 3.0])]
    input_df = (
        table(spark, "symbol string, bucket_ms bigint, x double, never double", rows)
        .repartition(2)
        .checkpoint()
    )
    with measured(spark) as metrics:
        imputed_df = impute(input_df, ["x", "never"], SeriesSpec(block_width=None))
    assert metrics.stages == 2
    assert_rows(
        imputed_df.select("x", "never"), [(1.0, None), (1.0, None), (3.0, None)]
    )


def test_impute_preserves_null_symbols_duplicates_and_empty_input(spark):
    rows = [
        (None, minute(0), None),
        (None, minute(1), 2.0),
        *[("AAA", minute(0), 5.0)] * 2,
    ]
    input_df = table(spark, "symbol string, bucket_ms bigint, x double", rows)
    assert_rows(impute(input_df, ["x"]), [(None, minute(0), 5.0), *rows[1:]])
    for empty_df in (input_df.limit(0), input_df.checkpoint().filter("x > 9")):
        assert_rows(impute(empty_df, ["x"]), [])


def test_export_drops_unlabelled_minutes_before_lags_and_imputation(data, tmp_path):
    export = export_features(data, f"{tmp_path}/export")
    first, last = export.matrix().collect()
    assert [(row.bucket_ms, row.direction_next_30s) for row in (first, last)] == [
        (minute(0), -1),
        (minute(3), 0),
    ]
    assert (first.quote_staleness_ms, first.depth_imb_top1, first.taker_imb) == (
        15_000,
        0.5,
        -0.5,
    )
    assert (
        first.microprice_premium_bp
        == pytest.approx(49.019608)
        == -first.vwap_premium_bp
    )
    assert last.ret_1m == first.ret_1m == pytest.approx(math.log(100 / 102))
    assert (last.n_trades, last.taker_qty_tot, last.depth_imb_top1, last.rv_3m) == (
        2,
        0,
        0.5,
        None,
    )
    assert (last.min_sin, last.hour_cos) == pytest.approx((math.sin(math.pi / 10), 1))

    columns = ["symbol", "bucket_ms", *FEATURES, "direction_next_30s"]
    (csv_file,) = tmp_path.glob("export/features.csv/*.csv")
    header, *lines = csv.reader(csv_file.read_text().splitlines())
    assert header == columns and [int(line[1]) for line in lines] == [
        minute(0),
        minute(3),
    ]
    int_dtypes = dict.fromkeys(
        ["bucket_ms", "quote_staleness_ms", "direction_next_30s"], "int64"
    )
    assert json.loads((tmp_path / "export/feature_schema.json").read_text()) == {
        "version": 2,
        "horizon_seconds": 30,
        "index_cols": columns[:2],
        "feature_cols": columns[2:-1],
        "label_col": columns[-1],
        "dtypes": dict.fromkeys(columns, "float64") | int_dtypes | {"symbol": "string"},
        "row_count": 2,
    }


def test_warehouse_features_match_staged_data_features(spark, data, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    load_feeds(staged_batches(data, METRIC_FEEDS), warehouse)
    build_metrics(warehouse)
    features_df = warehouse.minute_table("features_minute").read()
    assert_rows(
        features_df.select("bucket_ms", "n_trades"),
        [(minute(i), {0: 2, 1: 1}.get(i)) for i in range(8)],
    )
    assert_rows(
        build_features(warehouse, 60, "bucket_end"),
        build_features(data, 60, "bucket_end"),
    )


def test_empty_feeds_produce_empty_export(spark, tmp_path):
    export = export_features(
        create_dataset(spark, tmp_path, [[]] * 4), f"{tmp_path}/export"
    )
    assert (
        export.matrix().count(),
        len(export.matrix().columns),
        export.manifest().row_count,
    ) == (0, 33, 0)
