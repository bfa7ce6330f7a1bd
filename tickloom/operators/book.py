"""Order book snapshots from depth updates.

Replaying updates is inherently sequential, with one pass per symbol. This module uses set operations instead: each
level gets a validity interval covering the minutes at whose close it is active, and a snapshot selects the best
levels whose intervals cover its minute. Cost scales with the number of updates, not with book depth times minutes.

Both sides share the same logic through ``merit``, a signed price (positive for bids, negative for asks) where
higher is better. A posted level crosses opposite-side levels whose ``merit`` is at least the negative of its own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feeds import SIDES
from tickloom.functions.clock import MINUTE_MS, bucket_number
from tickloom.operators.ranges import find_first_at_or_below, top_covering_ranges
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import snapshot

BOOK_SIDE = ["symbol", "side"]


def order_book_snapshots(levels: DataFrame, depth: int = 5) -> DataFrame:
    """Return the top ``depth`` levels per side at the end of each minute with an update, given keyed depth rows.

    A level is removed when its size is set to 0. Because the feed can drop removals, it is also removed when the
    opposite side later posts at or through its price.
    """
    changes = snapshot(_minute_changes(levels))
    first_ms, last_ms = changes.agg(F.min("bucket_ms"), F.max("bucket_ms")).first()
    first_ms, last_ms = first_ms or 0, last_ms or 0
    n_minutes = (last_ms - first_ms) // MINUTE_MS + 1
    changes = changes.withColumn(
        "at", bucket_number(F.col("bucket_ms") - first_ms, MINUTE_MS)
    )

    minutes = (
        changes.select("symbol", "at")
        .distinct()
        .withColumn("side", F.explode(F.lit(list(SIDES))))
    )
    return top_covering_ranges(
        minutes,
        _level_lifetimes(changes, n_minutes),
        BOOK_SIDE,
        "merit",
        depth,
        n_minutes,
    ).select(
        "symbol",
        (F.col("at") * MINUTE_MS + first_ms).alias("bucket_ms"),
        "side",
        F.col("rank").alias("level_no"),
        F.abs("merit").alias("price"),
        "qty",
    )


def _minute_changes(levels: DataFrame) -> DataFrame:
    """Aggregate updates per minute and level: last size, ``posted`` (any size > 0) and ``stands`` (still active)."""
    price = F.col("price")
    qty = F.col("qty")
    is_bid = F.col("side") == "bid"
    seq_key = F.struct("ts_ms", "final_update_id")
    updated_levels = (
        with_receive_time(
            levels.filter((price > 0) & (qty >= 0) & F.col("side").isin(*SIDES))
        )
        .groupBy("price", "bucket_ms", *BOOK_SIDE)
        .agg(
            F.max(F.struct(seq_key.alias("moment"), qty)).alias("last"),
            F.max(F.when(qty > 0, seq_key)).alias("post"),
        )
    )
    minute_window = Window.partitionBy("bucket_ms", "symbol")
    ask_at_or_below = F.max(F.when(~is_bid, F.col("post"))).over(
        minute_window.orderBy(price)
    )
    bid_at_or_above = F.max(F.when(is_bid, F.col("post"))).over(
        minute_window.orderBy(price.desc())
    )
    is_crossed = F.when(is_bid, ask_at_or_below).otherwise(bid_at_or_above) > F.col(
        "last.moment"
    )
    return updated_levels.select(
        *BOOK_SIDE,
        "bucket_ms",
        F.when(is_bid, price).otherwise(-price).alias("merit"),
        F.col("last.qty"),
        F.col("post").isNotNull().alias("posted"),
        ((F.col("last.qty") > 0) & ~F.coalesce(is_crossed, F.lit(False))).alias(
            "stands"
        ),
    )


def _level_lifetimes(changes: DataFrame, n_minutes: int) -> DataFrame:
    """Return each active level's validity interval, minutes ``first`` to ``last``, until it is updated or crossed."""
    next_update = F.lead("at", default=n_minutes).over(
        Window.partitionBy("merit", *BOOK_SIDE).orderBy("at")
    )
    active_levels = (
        changes.withColumn("give_up", next_update)
        .filter("stands")
        .select(
            *BOOK_SIDE,
            F.col("at").alias("after"),
            F.col("merit").alias("bound"),
            "give_up",
            "qty",
        )
    )
    opposite_side = F.when(F.col("side") == "bid", "ask").otherwise("bid").alias("side")
    thresholds = (
        changes.filter("posted")
        .groupBy("symbol", opposite_side, "at")
        .agg((-F.max("merit")).alias("value"))
    )
    return find_first_at_or_below(
        active_levels, snapshot(thresholds), BOOK_SIDE, n_minutes
    ).select(
        *BOOK_SIDE,
        F.col("after").alias("first"),
        (F.least("found", "give_up") - 1).alias("last"),
        F.col("bound").alias("merit"),
        "qty",
    )
