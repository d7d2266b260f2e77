"""Match itemsets to the transactions that contain them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import canonical_itemset
from basketmill.functions.schemas import build_output_schema
from basketmill.functions.support import MIN_SUP
from basketmill.kernels.matching import count_matches, list_matches
from basketmill.operators.frequent import count_rows
from basketmill.plans.joins import (
    join_group_column,
    join_lookup,
    join_with_skew_handling,
)
from basketmill.plans.sizing import Measured, checkpoint_and_measure

MAX_BITMAP_PATTERNS = 20_000


class PatternIndex:
    """Index of distinct rows, each a non-empty itemset ``pattern`` and its output ``entry``.

    Small pattern tables are matched within each task by bitmap intersection. Large ones use a
    join: each pattern is keyed by its anchor, the item that appears in the fewest patterns, and
    is checked only against transactions containing that item.
    """

    def __init__(self, patterns: DataFrame):
        self.patterns = checkpoint_and_measure(patterns.select("pattern", "entry"))
        self.by_bitmaps = (
            self.patterns.is_small and 0 < self.patterns.rows <= MAX_BITMAP_PATTERNS
        )
        self._anchored = None if self.by_bitmaps else self._file_under_anchors()

    def hits(self, transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return partial counts of matching rows per pattern as ``(*by, entry, freq)``."""
        df = transactions.select(*by, "items")
        if self.by_bitmaps:
            return self._in_tasks(count_matches, df, by, "entry {}, freq bigint")
        return self._joined(df).selectExpr(*by, "entry", "1L AS freq")

    def held(self, transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(*keep, held, weight)``: ``weight`` rows match exactly the ``held`` entries."""
        df = transactions.select(*dict.fromkeys([*keep, "items"]))
        if self.by_bitmaps:
            matches = self._in_tasks(list_matches, df, keep, "held array<{}>")
            return matches.selectExpr("*", "1L AS weight")
        distinct_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS weight"))
        return (
            self._joined(distinct_df)
            .unionByName(distinct_df, allowMissingColumns=True)
            .groupBy(*distinct_df.columns)
            .agg(F.expr("sort_array(collect_list(entry)) AS held"))
            .select(*keep, "held", "weight")
        )

    def _in_tasks(
        self, kernel: Callable, df: DataFrame, keep: Sequence[str], ddl_template: str
    ) -> DataFrame:
        """Run a kernel that appends the columns in ``ddl_template`` (``{}`` is the entry type)."""
        patterns_df = self.patterns.frame
        patterns, entries = (
            column.combine_chunks() for column in patterns_df.toArrow().columns
        )
        return df.mapInArrow(
            partial(kernel, patterns=patterns, entries=entries, keep=list(keep)),
            build_output_schema(
                df, keep, ddl_template.format(dict(patterns_df.dtypes)["entry"])
            ),
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", "explode_outer(array_distinct(items)) AS anchor")
        joined = join_with_skew_handling(exploded, self._anchored, ["anchor"])
        return joined.where("size(array_except(pattern, items)) = 0").drop(
            "anchor", "pattern"
        )

    def _file_under_anchors(self) -> Measured:
        pattern_items = self.patterns.frame.selectExpr(
            "*", "explode(pattern) AS member"
        )
        pattern_counts = pattern_items.groupBy("member").agg(
            F.expr("count(*) AS n_patterns")
        )
        return checkpoint_and_measure(
            join_lookup(pattern_items, pattern_counts, ["member"])
            .groupBy("pattern", "entry")
            .agg(F.expr("min_by(member, (n_patterns, member)) AS anchor"))
        )


def index_watchlist(watchlist: DataFrame) -> PatternIndex:
    """Index non-empty itemsets as ``(watch_id, k, min_sup)``; invalid supports use the default."""
    support_sql = f"IF(min_sup BETWEEN 0 AND 1, min_sup, {MIN_SUP}D) AS min_sup"
    patterns = watchlist.withColumn("pattern", canonical_itemset()).where(
        "size(pattern) > 0"
    )
    return PatternIndex(
        patterns.selectExpr(
            "pattern", f"struct(watch_id, size(pattern) AS k, {support_sql}) AS entry"
        )
    )


def meets_watchlist_support() -> Column:
    """Check that a watchlist itemset occurs at least once and meets its own ``min_sup``."""
    return F.expr("freq >= greatest(1, ceil(min_sup * m_rows))")


def compute_watchlist_support(
    transactions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return ``(watch_id, k, freq, is_frequent)`` per watchlist itemset, even if unmatched."""
    index = index_watchlist(watchlist)
    counts = (
        index.hits(transactions)
        .unionByName(index.patterns.frame.selectExpr("entry", "0L AS freq"))
        .groupBy("entry.watch_id", "entry.k", "entry.min_sup")
        .agg(F.sum("freq").alias("freq"))
    )
    return join_group_column(counts, count_rows(transactions), "m_rows").select(
        "watch_id", "k", "freq", meets_watchlist_support().alias("is_frequent")
    )
