"""Reports by event day that stay exact regardless of how late data arrives.

A watermark would drop late rows, and without one the state store would grow without bound. Counts
and reports are therefore stored in tables partitioned by day, and only the partitions affected by
a batch are read and overwritten. Unaffected partitions use storage but no compute.
"""

from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.dates import is_in_days
from basketmill.functions.items import non_null_items
from basketmill.functions.support import MIN_SUP
from basketmill.operators.counting import (
    IS_ITEM,
    add_counts,
    as_itemsets,
    aggregate_occurrences,
)
from basketmill.operators.frequent import (
    count_among,
    count_among_own,
    filter_frequent,
    prune_partial_counts,
    get_stored_totals,
)
from basketmill.operators.reports import TOP_N, rank_with_group_total
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.ranking import top_n_per_group
from basketmill.plans.workspace import materialize
from basketmill.sources.day_table import DayPartitionedTable
from basketmill.sources.tables import write_table
from basketmill.streaming.job import TableJob

# Number of items per day in the first pass for top pairs. Affects runtime, not the result.
TOP_ITEM_COUNT = 128


class DailyReport(TableJob):
    """Base class for reports over ``n_days``-day periods, keyed by start date in ``period``."""

    period = "event_day"
    n_days = 1

    def __init__(self, spark: SparkSession, folder: str, **settings):
        super().__init__(spark, folder, **settings)
        self.counts = DayPartitionedTable(
            spark, f"{folder}/counts", "event_day", self.add_up
        )
        self.published = DayPartitionedTable(
            spark, f"{folder}/report", self.period, small_days=True
        )
        self.tables = [self.counts, self.published]

    @abstractmethod
    def count(self, baskets: DataFrame) -> DataFrame:
        """Aggregate a batch by ``event_day`` into the counts the report needs."""

    def add_up(self, partial_counts: DataFrame) -> DataFrame:
        """Merge the partial counts from multiple batches."""
        return add_counts(partial_counts, ["event_day"])

    @abstractmethod
    def report(
        self, partial_counts: DataFrame, start_days: Collection[int]
    ) -> DataFrame:
        """Build a report from partial counts, covering at least the periods in ``start_days``."""

    def process(self, batch: DataFrame, load_id: str) -> None:
        baskets = batch.selectExpr("to_date(occurred_at) AS event_day", "items")
        self.counts.add(load_id, self.count(baskets.dropna(subset=["event_day"])))

        start_days = {
            day - offset
            for day in self.counts.newest_days()
            for offset in range(self.n_days)
        }
        required_days = {
            start + offset for start in start_days for offset in range(self.n_days)
        }
        report = self.report(self.counts.parts(required_days), start_days)
        self.published.replace_days(
            load_id, report.where(is_in_days(self.period, start_days)), start_days
        )

    def result(self) -> DataFrame:
        return self.published.parts()


class DailyPairReport(DailyReport):
    """Base class for reports that compute pair counts on demand from stored baskets.

    Pairs are not stored because most occur only once and they far outnumber the input rows. Each
    day stores its row count, item counts and raw baskets (rows with a null ``freq``). A pair is
    never more frequent than its items, so only items that can qualify for the report are paired.
    If late data makes another item a candidate, its earlier baskets are still available.
    """

    def count(self, baskets: DataFrame) -> DataFrame:
        item_a = F.explode(F.array_prepend(non_null_items(), None)).alias("item_a")
        null_item_b = F.lit(None).cast("string").alias("item_b")
        counts = aggregate_occurrences(
            repartition_if_small(baskets).select("event_day", item_a, null_item_b),
            ["event_day"],
        )
        return counts.unionByName(baskets, allowMissingColumns=True)

    def add_up(self, partial_counts: DataFrame) -> DataFrame:
        counts, baskets = self.split(partial_counts)
        return add_counts(counts, ["event_day"]).unionByName(
            baskets, allowMissingColumns=True
        )

    @staticmethod
    def split(stored_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into partial counts (no pairs) and ``(event_day, items)`` baskets."""
        counts = stored_rows.where("freq IS NOT NULL").drop("items")
        return counts, stored_rows.where("freq IS NULL").select("event_day", "items")


class DailyTopPairs(DailyPairReport):
    """Report each day's most frequent pairs as ``(event_day, rank, item_a, item_b, freq, m_rows)``.

    Rows with no event time, or sent more than ``grace_hours`` after it, are quarantined in
    ``set_aside``. Lateness is based on the row's own timestamps, not on its arrival time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n: int = TOP_N, grace_hours: int = 24
    ):
        super().__init__(spark, folder, n=n, grace_hours=grace_hours)
        self.n = n
        self.grace_hours = grace_hours

    def process(self, batch: DataFrame, load_id: str) -> None:
        deadline = f"occurred_at + INTERVAL {int(self.grace_hours)} HOURS"
        is_late = F.expr(f"occurred_at IS NULL OR (sent_at > {deadline}) IS TRUE")
        write_table(batch.where(is_late), f"{self.folder}/set_aside/load={load_id}")
        super().process(batch.where(~is_late), load_id)

    def report(
        self, partial_counts: DataFrame, start_days: Collection[int]
    ) -> DataFrame:
        """Rank the pairs of each day's top items, then recompute days with additional candidates.

        An item is a candidate if its count is at least that of the pair at rank ``n``, or if the
        day has fewer than ``n`` ranked pairs.
        """
        group_cols = ["event_day"]
        counts, baskets = self.split(partial_counts)
        item_counts = materialize(add_counts(counts.where(IS_ITEM), group_cols))
        item_counts = item_counts.selectExpr("event_day", "item_a AS item", "freq")
        top_items = top_n_per_group(
            item_counts, group_cols, [F.desc("freq"), "item"], TOP_ITEM_COUNT
        )
        top_pairs = materialize(
            self._ranked(count_among(baskets, top_items, group_cols))
        )

        thresholds = top_pairs.where(f"rank = {self.n}").selectExpr(
            "event_day", "freq AS bar"
        )
        candidates = item_counts.join(
            F.broadcast(thresholds), group_cols, "left"
        ).where("freq >= coalesce(bar, 1)")
        days_over_limit = (
            candidates.groupBy(*group_cols).count().where(f"count > {TOP_ITEM_COUNT}")
        )
        recount_days = [
            day for (day,) in days_over_limit.select(F.unix_date("event_day")).collect()
        ]
        if not recount_days:
            return top_pairs
        needs_recount = is_in_days("event_day", recount_days)
        recounted = count_among_own(
            baskets.where(needs_recount), candidates.where(needs_recount), group_cols
        )
        return top_pairs.where(~needs_recount).unionByName(self._ranked(recounted))

    def _ranked(self, counts: DataFrame) -> DataFrame:
        pairs = counts.where(f"NOT ({IS_ITEM})")
        ranked = rank_with_group_total(
            pairs, ["event_day"], ["item_a", "item_b"], self.n, "m_rows"
        )
        return ranked.select("event_day", "rank", "item_a", "item_b", "freq", "m_rows")


class SlidingWindowItemsets(DailyPairReport):
    """Report frequent itemsets per window as ``(window_start, items, k, freq, m_rows)``.

    Windows span ``n_days`` days and slide by one day. Pairs are counted per day, using only items
    that are frequent in at least one reported window. Counts are pruned before being exploded
    into their windows.
    """

    period = "window_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_sup: float = MIN_SUP,
        n_days: int = 7,
    ):
        super().__init__(spark, folder, min_sup=min_sup, n_days=n_days)
        self.min_sup = min_sup
        self.n_days = n_days

    def report(
        self, partial_counts: DataFrame, start_days: Collection[int]
    ) -> DataFrame:
        item_counts, baskets = self.split(partial_counts)
        frequent_items = (
            self._frequent(item_counts)
            .where(IS_ITEM)
            .where(is_in_days(self.period, start_days))
        )
        counts = count_among(
            baskets, frequent_items.selectExpr("item_a AS item"), ["event_day"]
        )
        return as_itemsets(
            self._frequent(materialize(counts)), [self.period], ["m_rows"]
        )

    def _frequent(self, partial_counts: DataFrame) -> DataFrame:
        """Compute the frequent itemsets of each window from daily partial counts."""
        group_cols = [self.period]
        candidates = prune_partial_counts(partial_counts, self.min_sup, ["event_day"])
        counts = add_counts(self._in_windows(candidates), group_cols)
        totals = get_stored_totals(self._in_windows(partial_counts), group_cols)
        return filter_frequent(counts, totals, self.min_sup, group_cols)

    def _in_windows(self, counts: DataFrame) -> DataFrame:
        exploded = counts.selectExpr(
            "*", f"explode(sequence(0, {self.n_days - 1})) AS back"
        )
        return exploded.withColumn(self.period, F.date_sub("event_day", "back"))
