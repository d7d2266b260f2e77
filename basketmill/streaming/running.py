"""Incrementally maintain frequent items and pairs over a stream's full history."""

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP, pruning_support
from basketmill.operators.counting import add_counts, as_itemsets, count_itemsets
from basketmill.operators.frequent import (
    filter_frequent,
    prune_partial_counts,
    get_stored_totals,
)
from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.sizing import collect_as_literals, checkpoint_and_measure
from basketmill.sources.merge_table import MergeTable
from basketmill.streaming.job import TableJob

# Struct fields use null-safe equality, so this join key also matches single items and the row total.
_ITEMSET_KEY_SQL = "struct(item_a, item_b) AS itemset"


class RunningItemsets(TableJob):
    """Stores all counts, and publishes the frequent itemsets and row total after each batch.

    Any pair may become frequent later, so counts never expire. A state store's per-key overhead
    makes that too expensive, so each batch appends its counts to a table instead.

    The full history is rarely scanned. Running totals are tracked for itemsets that met half of
    ``min_sup`` at the last scan. An untracked itemset cannot become frequent overall without being
    frequent in some batch, and only that triggers a rescan to rebuild the tracked set.
    """

    def __init__(self, spark: SparkSession, folder: str, min_sup: float = MIN_SUP):
        super().__init__(spark, folder, min_sup=min_sup)
        self.min_sup = min_sup
        self.counts = MergeTable(spark, f"{folder}/counts", add_counts)
        self.tracked = MergeTable(spark, f"{folder}/tracked")
        self.published = MergeTable(spark, f"{folder}/frequent")
        self.tables = [self.counts, self.tracked, self.published]

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.counts.add(load_id, count_itemsets(batch_df, repeats=True))
        if not self.tracked.has(load_id):
            self.tracked.replace(load_id, self._tracked_after(self.counts.newest()))
        tracked_df = self.tracked.read()
        self.published.replace(
            load_id,
            filter_frequent(tracked_df, get_stored_totals(tracked_df), self.min_sup),
        )

    def result(self) -> DataFrame:
        """Return the current frequent itemsets as ``(items, k, freq)``."""
        return as_itemsets(self.published.read())

    def _tracked_after(self, batch_counts_df: DataFrame) -> DataFrame:
        if not self.tracked.last_load():
            return self._tracked_from_history()
        tracked_df = self.tracked.read()
        tracked_keys = checkpoint_and_measure(tracked_df.selectExpr(_ITEMSET_KEY_SQL))
        keyed_df = batch_counts_df.selectExpr("*", _ITEMSET_KEY_SQL)
        totals_df = collect_as_literals(get_stored_totals(batch_counts_df))
        batch_frequent_df = filter_frequent(
            keyed_df, totals_df, pruning_support(self.min_sup)
        )
        if not join_with_skew_handling(
            batch_frequent_df, tracked_keys, ["itemset"], "anti"
        ).isEmpty():
            return self._tracked_from_history()
        increments_df = join_with_skew_handling(
            keyed_df, tracked_keys, ["itemset"], "semi"
        ).drop("itemset")
        return add_counts(tracked_df.unionByName(increments_df))

    def _tracked_from_history(self) -> DataFrame:
        counts_df = self.counts.parts()
        tracking_support = self.min_sup / 2
        totals_df = collect_as_literals(get_stored_totals(counts_df))
        # A single part is already fully aggregated, so low counts can be filtered out at read time.
        if totals_df.first().n_parts > 1:
            counts_df = add_counts(
                prune_partial_counts(counts_df, tracking_support, totals=totals_df)
            )
        return filter_frequent(counts_df, totals_df, tracking_support).drop("m_rows")
