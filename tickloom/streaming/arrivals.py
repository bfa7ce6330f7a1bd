"""Stream deduplication that keeps the earliest row per key by receive time, regardless of read order."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds import Feed
from tickloom.operators.keyed import filter_valid_rows, deduplicate_by_arrival
from tickloom.operators.ticks import with_receive_time
from tickloom.runtime import snapshot, run_concurrently
from tickloom.sources.tables import FeedTable, MinuteSet


class ArrivalLog:
    """Tracks the first arrival of every key read so far in two append-only tables.

    ``leaders`` stores each row that was the earliest for its key when it was read. If a duplicate with an earlier
    timestamp is read later, the superseded row is appended to ``overtaken``, which avoids rewriting a day of ticks.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.feed = feed
        self.leaders = FeedTable(spark, f"{path}/leaders", feed)
        self.overtaken = FeedTable(spark, f"{path}/overtaken", feed)

    def absorb(self, batch_df: DataFrame, is_cached: bool = False) -> MinuteSet:
        """Record a batch and return every minute that contains or once contained one of its keys, even on replay."""
        if self.leaders.is_new():
            return self._record(
                *MinuteSet.behind(
                    with_receive_time(deduplicate_by_arrival(batch_df, self.feed))
                )
            )

        incoming = filter_valid_rows(
            batch_df if is_cached else snapshot(batch_df), self.feed
        )
        existing = self.leaders.near(incoming).join(
            incoming, list(self.feed.key), "left_semi"
        )
        combined = incoming.withColumn("is_fresh", F.lit(True)).unionByName(
            existing.withColumn("is_fresh", F.lit(False))
        )
        # is_fresh is the final tie-breaker, so a stored row takes precedence over its replayed duplicate.
        new_arrivals = deduplicate_by_arrival(combined, self.feed).filter("is_fresh")
        affected_rows = with_receive_time(
            new_arrivals.unionByName(existing.withColumn("is_fresh", F.lit(False)))
        )
        earliest_new, latest_existing = (
            agg_func(F.when(F.col("is_fresh") == is_fresh, F.col("recv_unix")))
            for agg_func, is_fresh in ((F.min, True), (F.max, False))
        )
        affected_rows, minutes, may_supersede = MinuteSet.behind(
            affected_rows, earliest_new <= latest_existing
        )
        new_arrivals = affected_rows.filter("is_fresh")
        if may_supersede:
            self.overtaken.append(
                affected_rows.filter("NOT is_fresh").join(
                    new_arrivals, list(self.feed.key), "left_semi"
                )
            )
        return self._record(new_arrivals, minutes)

    def at(self, minutes: MinuteSet) -> DataFrame:
        """Return the first arrivals received in the given symbol-minutes."""
        arrivals = self.leaders.at(minutes).alias("leader")
        superseded = self.overtaken.at(minutes).alias("loser")
        join_conditions = (
            F.col(f"leader.{name}").eqNullSafe(F.col(f"loser.{name}"))
            for name in self.feed.columns
        )
        return arrivals.join(superseded, reduce(and_, join_conditions), "left_anti")

    def _record(self, arrivals: DataFrame, minutes: MinuteSet) -> MinuteSet:
        return run_concurrently(
            self.leaders.spark,
            minutes.without_repeats,
            lambda: self.leaders.append(arrivals),
        )[0]
