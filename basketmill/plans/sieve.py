"""A fixed-size pre-filter for keys: a single-hash Bloom filter stored in an ``array<bigint>``.

Miners use it to prune infrequent items before generating pairs. It has no false negatives, and the
exact threshold later removes the few false positives. Its size is bounded independently of the
data, so it can be sent to every task however large the vocabulary is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HashFilter:
    """Builds and probes single-hash Bloom filters of ``slots`` bits."""

    slots: int

    def build(
        self, keys_df: DataFrame, key_sql: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build one ``sieve`` bitmap per group from the values of ``key_sql`` in ``keys_df``."""
        bitmap_words = (
            keys_df.selectExpr(*by, f"{self._slot(key_sql)} AS slot")
            .groupBy(*by, F.expr("shiftright(slot, 6) AS place"))
            .agg(F.expr("bit_or(shiftleft(1L, slot & 63)) AS bits"))
            .groupBy(*by)
            .agg(F.expr("sort_array(collect_list(struct(place, bits))) AS words"))
        )
        gap_sql = "word.place - coalesce(get(words, i - 1).place, -1) - 1"
        padded_sql = f"array_append(array_repeat(0L, {gap_sql}), word.bits)"
        return bitmap_words.selectExpr(
            *by, f"flatten(transform(words, (word, i) -> {padded_sql})) AS sieve"
        )

    def passes_sql(self, key_sql: str) -> str:
        """Return a SQL predicate that is true if the ``sieve`` column may contain ``key_sql``."""
        slot_sql = self._slot(key_sql)
        return f"bit_get(get(sieve, shiftright({slot_sql}, 6)), {slot_sql} & 63) = 1"

    def _slot(self, key_sql: str) -> str:
        return f"pmod(hash({key_sql}), {self.slots})"


TABLE_HASH_FILTER = HashFilter(slots=1 << 20)
GROUP_HASH_FILTER = HashFilter(slots=1 << 14)
