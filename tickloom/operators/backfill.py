"""Backfill gaps in captured trades from a secondary collector and from aggregate trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import TRADE
from tickloom.operators.ranges import CELL, cell_totals, covering_cells
from tickloom.operators.reconcile import RELATIVE_TOLERANCE
from tickloom.operators.ticks import is_valid_trade

# Non-key trade columns available from every source.
TRADE_VALUE_COLUMNS = [
    "price",
    "quantity",
    "trade_time",
    "is_the_buyer_the_market_maker",
    "recv_unix",
]
_ID_BITS = 4


def _deduplicate_by_rank(trades: DataFrame, rank_col: str) -> DataFrame:
    """Keep the row with the lowest rank per key. Rows are kept whole, so nulls are never filled from another source."""
    best_row = F.min_by(F.struct(*TRADE_VALUE_COLUMNS, "source"), rank_col).alias(
        "best"
    )
    return trades.groupBy(*TRADE.key).agg(best_row).select(*TRADE.key, "best.*")


def merge_trade_sources(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Merge valid trades from two keyed tables and add ``source``. Use ``secondary`` for missing or invalid trades."""
    ranked_primary = primary.withColumns(
        {"source": F.lit("captured"), "choice": F.lit(1)}
    )
    ranked_secondary = secondary.withColumns(
        {"source": F.lit("second"), "choice": F.lit(2)}
    )
    return _deduplicate_by_rank(
        ranked_primary.unionByName(ranked_secondary).filter(is_valid_trade()), "choice"
    )


def recover_trades(aggregates: DataFrame, known_trades: DataFrame) -> DataFrame:
    """Recover each trade that is the only missing id in an aggregate's range, assigning it the remaining quantity.

    Other values are copied from the aggregate; if several match, the one with the lowest id is used. Range totals are
    computed from aligned cells of ids, so ranges may overlap and be of any width.
    """
    first = F.col("first_trade_id")
    last = F.col("last_trade_id")
    measures = {
        "n_known": F.lit(1).cast("bigint"),
        "qty_known": F.col("quantity"),
        "ids_known": F.col("trade_id"),
    }
    aggs = [
        agg_fn(name).alias(name)
        for name, agg_fn in zip(measures, (F.sum, F.sum, F.bit_xor))
    ]
    cells = cell_totals(known_trades, ["symbol"], "trade_id", measures, aggs, _ID_BITS)
    ranges = aggregates.filter(is_valid_trade() & (first <= last))
    range_cells = covering_cells(ranges, "first_trade_id", "last_trade_id", _ID_BITS)
    group_cols = ["symbol", "aggregate_trade_id", first, last, *TRADE_VALUE_COLUMNS]
    totals = (
        range_cells.join(cells, ["symbol", *CELL], "left")
        .groupBy(*group_cols)
        .agg(*aggs)
        .fillna(0, list(measures))
    )

    remaining_qty = F.col("quantity") - F.col("qty_known")
    has_one_missing = F.try_subtract(last, first) == F.col("n_known")
    recoverable = totals.filter(
        has_one_missing & (remaining_qty > RELATIVE_TOLERANCE * F.col("quantity"))
    )
    trade_id = (
        _xor_up_to(last)
        .bitwiseXOR(_xor_up_to(first))
        .bitwiseXOR(first)
        .bitwiseXOR(F.col("ids_known"))
    )
    recovered = recoverable.withColumns(
        {"trade_id": trade_id, "quantity": remaining_qty, "source": F.lit("aggregate")}
    )
    return _deduplicate_by_rank(recovered, "aggregate_trade_id")


def _xor_up_to(n: Column) -> Column:
    """Return the XOR of the integers 0 to ``n``. Aligned groups of four cancel out; unlike a sum, it cannot overflow."""
    return F.array(n, F.lit(1), n.bitwiseXOR(1), F.lit(0))[n.bitwiseAND(3).cast("int")]
