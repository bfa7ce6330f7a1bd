"""Check physical plan properties that affect performance at scale but go unnoticed on small datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import quote, table, ticks
from tickloom import runtime
from tickloom.feeds import BOOK_TICKER
from tickloom.functions.clock import DAY_MS
from tickloom.operators.resample import dense_minute_grid
from tickloom.queries.catalog import QUERIES


@pytest.fixture
def final_plan(spark, data_root):
    def get_final_plan(query_name: str) -> str:
        result_df = QUERIES[query_name](spark, f"{data_root}/sf0.001")
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name, n_tables",
    [
        ("rolling_vol_5m", 1),
        ("forward_labels", 1),
        ("return_features", 1),
        ("volume_zscores", 2),
        ("imbalance_features", 2),
        ("depth_sequence_gaps", 1),
        ("crossed_quote_episodes", 1),
        ("dense_minute_grid", 1),
        ("time_weighted_spread", 1),
        ("trades_with_quotes", 2),
        ("trade_markouts", 2),
        ("reconcile_agg_trades", 2),
    ],
)
def test_plan_scans_each_table_once_and_avoids_unscalable_operators(
    final_plan, name, n_tables
):
    plan = final_plan(name)
    assert plan.count("FileScan") == n_tables
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_plan_deduplicates_before_shuffle_and_prunes_unused_columns(final_plan):
    plan = final_plan("rolling_vol_5m")
    assert re.search(r"WindowGroupLimit \[event_time#\w+, symbol#\w+\].*Partial", plan)
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(symbol\)", plan)
    assert "high_price" not in plan


def test_frames_are_parsed_once_without_shuffle(final_plan):
    plan = final_plan("decode_depth_levels")
    (parse_node,) = (node for node in plan.splitlines() if "from_json" in node)
    assert "Generate explode(array(coalesce(" in parse_node and "Exchange" not in plan


def test_long_gap_fill_is_distributed_across_partitions(spark):
    grid_df = dense_minute_grid(
        ticks(spark, BOOK_TICKER, [quote(1, 0), quote(2, 64 * DAY_MS)])
    )
    partition_sizes = [
        size for _, size in grid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 64 * 1440 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_only_small_tables_get_a_broadcast_hint(spark):
    df = table(spark, "x bigint", [(1,)])
    assert runtime.broadcast_if_small(df, runtime.MAX_BROADCAST_ROWS) is not df
    assert runtime.broadcast_if_small(df, runtime.MAX_BROADCAST_ROWS + 1) is df


def test_run_folder_is_under_session_checkpoint_dir(spark):
    assert runtime.new_run_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
