"""Integer range queries implemented as equi-joins, regardless of range width or overlap.

Positions are grouped into aligned cells: cell ``c`` of level ``k`` holds the positions whose value
shifted right by ``k * bits`` is ``c``. A range splits into a few cells per level, and a position lies
in one cell per level, so both sides of the join grow only logarithmically with the range width.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.runtime import snapshot, union_all

CELL = ["level", "cell"]
SEARCH_BITS = 6


def _shift_right(value: Column, shift: Column) -> Column:
    return F.call_function("shiftright", value, shift)


def _integer_sequence(start: Column, n: Column) -> Column:
    """Return an array of ``n`` consecutive integers beginning at ``start``."""
    return F.when(n > 0, F.sequence(start, start + (n - 1))).otherwise(
        F.array().cast("array<bigint>")
    )


def top_level(width: int, bits: int) -> int:
    """Return the highest level whose cells fit into a range of the given width."""
    return (max(width, 1).bit_length() - 1) // bits


def covering_cells(
    ranges: DataFrame, start_col: str, end_col: str, bits: int
) -> DataFrame:
    """Explode each range ``[start_col, end_col]`` into its largest disjoint cells, adding ``level`` and ``cell``."""
    start = F.col(start_col)
    end = F.col(end_col)
    radix = 1 << bits
    width = F.coalesce(F.try_subtract(end, start).cast("double") + 1, F.lit(2.0**63))
    # The epsilon prevents rounding errors from dropping a level. An extra level is harmless, as it yields no cells.
    levels = F.sequence(F.lit(0), F.floor((F.log2(width) + 1e-9) / bits).cast("int"))

    shift = F.col("level") * bits
    mask = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), shift))
    full_cell_bounds = {
        "_low": _shift_right(start, shift)
        + (start.bitwiseAND(mask) != 0).cast("bigint"),
        "_high": _shift_right(end, shift)
        - (end.bitwiseAND(mask) != mask).cast("bigint"),
    }
    # Each level emits only the full cells before the first and after the last fully covered parent cell.
    low, high = F.col("_low"), F.col("_high")
    n_head = (radix - low.bitwiseAND(radix - 1)) % radix
    n_tail = (high.bitwiseAND(radix - 1) + 1) % radix
    has_parent = F.coalesce(
        F.try_subtract(high, low) >= n_head + n_tail + (radix - 1), F.lit(True)
    )
    edge_cells = F.concat(
        _integer_sequence(low, n_head), _integer_sequence(high - (n_tail - 1), n_tail)
    )
    return (
        ranges.withColumn("level", F.explode(levels))
        .withColumns(full_cell_bounds)
        .withColumn(
            "cell",
            F.explode(
                F.when(has_parent, edge_cells).otherwise(
                    _integer_sequence(low, high - low + 1)
                )
            ),
        )
        .drop(*full_cell_bounds)
    )


def containing_cells(
    points: DataFrame, position: Column, levels: Sequence[int], bits: int
) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``cell`` that contains its position."""
    return points.withColumn("level", F.explode(F.lit(list(levels)))).withColumn(
        "cell", _shift_right(position, F.col("level") * bits)
    )


def cell_totals(
    points: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, Column],
    agg_exprs: Sequence[Column],
    bits: int,
) -> DataFrame:
    """Aggregate ``measures`` per non-empty ``level`` and ``cell`` using ``agg_exprs``, which reference them by name.

    Higher levels are rolled up from level 2, which has far fewer rows than the input.
    """
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    leaf_cells = points.select(
        *keys, F.lit(0).alias("level"), F.col(position_col).alias("cell"), *measure_cols
    )

    def roll_up(cells: DataFrame, level: int, max_level: int) -> DataFrame:
        start = F.shiftleft("cell", level * bits)
        parents = containing_cells(
            cells.filter(F.col("level") == level),
            start,
            range(level + 1, max_level + 1),
            bits,
        )
        return parents.groupBy(*keys, *CELL).agg(*agg_exprs)

    lower_levels = roll_up(leaf_cells, 0, 2)
    return union_all(
        [leaf_cells, lower_levels, roll_up(lower_levels, 2, top_level(2**63, bits))]
    )


def top_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    score_col: str,
    limit: int,
    max_width: int,
) -> DataFrame:
    """Return the top ``limit`` ranges ``[first, last]`` by score that cover each point ``at``, with their ``rank``.

    Only a cell's top ranges can be among a point's top ranges, so each point joins to at most ``limit``
    ranges per level. ``max_width`` must be at least the width of the widest range.
    """
    bits = 2

    def keep_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, *keys).orderBy(F.desc(score_col))
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    cells = keep_top_n(
        covering_cells(ranges, "first", "last", bits).drop("first", "last"),
        "cell",
        "level",
    ).drop("rank")
    point_cells = containing_cells(
        points, F.col("at"), range(top_level(max_width, bits) + 1), bits
    )
    return keep_top_n(
        point_cells.join(cells, ["cell", "level", *keys]).drop(*CELL), "at"
    )


def find_first_at_or_below(
    searches: DataFrame, series: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Add ``found``: the first position after ``after`` at which the series' ``value`` is at most ``bound``.

    The series must have at most one row per key and position ``at``, with all positions in ``[0, span)``.
    ``found`` is null if there is no match; it may also be null if there is no match before ``give_up``.
    """
    results = _search(searches, series, list(keys), span, 0)
    return results.select(*searches.columns, "found")


def _search(
    searches: DataFrame, series: DataFrame, keys: list[str], span: int, shift: int
) -> DataFrame:
    """Search the 64-position node containing the start, then recurse on node minima for unresolved searches."""
    nodes = series.groupBy(*keys, F.shiftright("at", SEARCH_BITS).alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("entries"),
        F.min("value").alias("value"),
    )

    def search_node(df: DataFrame, node: Column) -> DataFrame:
        start = F.shiftright("after", shift)
        matches = F.filter(
            "entries",
            lambda entry: (entry["at"] > start) & (entry["value"] <= F.col("bound")),
        )
        joined = df.withColumn("node", node).join(
            nodes.drop("value"), [*keys, "node"], "left"
        )
        return joined.withColumn("found", F.get(matches, 0)["at"]).drop(
            "node", "entries"
        )

    parent_shift = shift + SEARCH_BITS
    start_node = F.shiftright("after", parent_shift)
    local_results = search_node(searches, start_node)
    if span <= 1 << parent_shift:
        return local_results
    local_results = snapshot(local_results)
    is_resolved = F.col("found").isNotNull() | (
        F.shiftright("give_up", parent_shift) == start_node
    )
    minima = nodes.select(*keys, F.col("node").alias("at"), "value")
    parent_results = _search(
        local_results.filter(~is_resolved), minima, keys, span, parent_shift
    )
    # Searches with no matching node fall back to their start node, which again yields null.
    return local_results.filter(is_resolved).unionByName(
        search_node(parent_results, F.coalesce("found", start_node))
    )
