"""Daily alerts for itemsets on a watchlist."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.operators.containment import index_watchlist, meets_watchlist_support
from basketmill.plans.joins import join_group_column
from basketmill.streaming.daily import DailyReport


class WatchlistAlerts(DailyReport):
    """Reports the days on which each watchlist entry meets its own support threshold.

    The output is ``(watch_id, event_day, freq, m_rows)``. Days affected by a batch are recomputed,
    so late-arriving rows can retract or reinstate an alert.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        self.index = index_watchlist(watchlist)
        [(digest,)] = self.index.patterns.frame.selectExpr(
            "bit_xor(xxhash64(*))"
        ).collect()
        super().__init__(spark, folder, watchlist=digest)

    def count(self, baskets_df: DataFrame) -> DataFrame:
        """Count matches per entry and day, plus daily row totals under a null ``watch_id``."""
        matches_df = self.index.hits(baskets_df, ["event_day"]).select(
            "event_day", "entry.*", "freq"
        )
        row_counts_df = baskets_df.selectExpr("event_day", "1L AS freq")
        return self.add_up(
            matches_df.unionByName(row_counts_df, allowMissingColumns=True)
        )

    def add_up(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("watch_id", "event_day", "min_sup").agg(
            F.sum("freq").alias("freq")
        )

    def report(self, partials_df: DataFrame, start_days: Collection[int]) -> DataFrame:
        row_counts_df = partials_df.where("watch_id IS NULL")
        totals_df = row_counts_df.groupBy("event_day").agg(
            F.sum("freq").alias("m_rows")
        )
        matches_df = self.add_up(partials_df.where("watch_id IS NOT NULL"))
        alerts_df = join_group_column(
            matches_df, totals_df, "m_rows", ["event_day"]
        ).where(meets_watchlist_support())
        return alerts_df.select("watch_id", "event_day", "freq", "m_rows")
