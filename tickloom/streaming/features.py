"""Live feature rows from a stream of frames.

The rows match the batch feature matrix after the forward fill. Median imputation is skipped because it would
use other symbols and later minutes: a feature stays null until its symbol first has a value.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import BOOK_TICKER, DEPTH, TICKER, TRADE
from tickloom.operators.features import (
    FEATURES,
    LOOKBACK_ROWS,
    derive_features,
    merge_features,
)
from tickloom.operators.labels import is_labelled
from tickloom.operators.series import MINUTE_KEY, forward_fill
from tickloom.plans.metrics import summary_table
from tickloom.runtime import snapshot, union_all
from tickloom.sources.tables import MinuteSet, MinuteTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import for_each_batch
from tickloom.streaming.metrics import merge_frames_into_minute_tables

# Initial number of rows to recompute after a late change, and its growth factor while the change still propagates.
_FIRST_REACH, _GROWTH = 2 * LOOKBACK_ROWS, 16


def feature_rows_table(warehouse: Warehouse) -> MinuteTable:
    value_schema = ", ".join(
        f"{name} {'bigint' if name == 'quote_staleness_ms' else 'double'}"
        for name in FEATURES
    )
    return warehouse.minute_table("feature_rows", value_schema)


def refresh_feature_rows(
    warehouse: Warehouse,
    changed: MinuteSet,
    follow: Callable[[MinuteSet, DataFrame], None] | None = None,
) -> None:
    """Incrementally update the feature rows from the changed minutes of the four minute tables.

    Late changes are propagated only as far as they affect the result, and only the hours that differ are rewritten.
    ``follow`` is called with each replacement before the table is written, so that a replay finds the same diff.
    """
    table = feature_rows_table(warehouse)
    if not changed.size:
        return
    for time_range in changed.stretches() if table.is_late(changed) else [changed]:
        if table.is_late(time_range):
            minutes, rows = _find_changed_feature_rows(warehouse, time_range)
        else:
            minutes, rows, _ = _recompute_feature_rows(warehouse, time_range)
        if follow:
            follow(minutes, rows := snapshot(rows))
        table.replace(minutes, rows)


def _find_changed_feature_rows(
    warehouse: Warehouse, changed: MinuteSet
) -> tuple[MinuteSet, DataFrame]:
    """Return the minutes whose feature rows differ from the stored ones, and their new rows.

    Beyond the rolling windows, a change propagates only through the forward fill and stops at the first row that
    matches the stored one. The search therefore continues only for symbols whose last recomputed row still differs.
    """
    diffs, n_following = [], _FIRST_REACH
    while changed.size:
        minutes, rows, quotes = _recompute_feature_rows(warehouse, changed, n_following)
        diff_minutes, rows = feature_rows_table(warehouse).changes(minutes, rows)
        diffs.append((diff_minutes, rows))
        boundary_diffs = diff_minutes.select(
            quotes.filter(f"NOT settled AND distance = {n_following}")
        )
        changed = MinuteSet.of(
            changed.members.join(boundary_diffs, "symbol", "left_semi")
        )
        n_following = n_following * _GROWTH
    minute_sets, row_dfs = zip(*diffs)
    return reduce(or_, minute_sets), union_all(row_dfs).dropDuplicates(MINUTE_KEY)


def _recompute_feature_rows(
    warehouse: Warehouse, changed: MinuteSet, n_following: int | None = None
) -> tuple[MinuteSet, DataFrame, DataFrame]:
    """Recompute features from each symbol's first change to ``n_following`` rows after its last.

    Return the minutes, their feature rows and the quotes used. The only earlier rows read are the 29 that the
    rolling windows need, whose stored features also seed the forward fill.
    """
    is_settled = F.col("settled")
    quotes, required = summary_table(warehouse, BOOK_TICKER).around(
        changed, LOOKBACK_ROWS, n_following, is_labelled()
    )
    merged = merge_features(
        quotes,
        *(
            summary_table(warehouse, feed).at(required)
            for feed in (TRADE, DEPTH, TICKER)
        ),
    )
    series = required.series
    derived = derive_features(
        snapshot(merged) if series.block_width else merged, series, keep=["settled"]
    )
    seed_rows = (
        feature_rows_table(warehouse)
        .at(required.narrowed(quotes.filter(is_settled)))
        .withColumn("settled", F.lit(True))
    )
    rows = forward_fill(
        seed_rows.unionByName(derived.filter(~is_settled)), FEATURES, series
    ).filter(~is_settled)
    return (
        changed
        | required.narrowed(quotes.filter(~is_settled), first_hour=changed.hours[0]),
        rows,
        quotes,
    )


def stream_feature_rows(
    frames: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep the ``feature_rows`` table up to date. Late frames correct or remove the rows that depend on them."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_feature_rows(
            warehouse, merge_frames_into_minute_tables(warehouse, batch_df)
        )

    return for_each_batch(
        frames, process_batch, warehouse.path("_checkpoints/feature_rows"), interval
    )
