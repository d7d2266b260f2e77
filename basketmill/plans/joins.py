"""Joins of a large, possibly skewed table with a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import unique_column_name
from basketmill.plans.sizing import Measured, with_join_hint, checkpoint_and_measure
from basketmill.plans.workspace import materialize

HOT_KEYS = 4096


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and measure ``lookup``, then join it using ``join_with_skew_handling``."""
    return join_with_skew_handling(df, checkpoint_and_measure(lookup), on, how)


def join_with_skew_handling(
    df: DataFrame, lookup: Measured, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` (``inner``, ``left``, ``semi`` or ``anti``), mitigating key skew.

    A small lookup is broadcast. Otherwise ``df`` is scanned twice, to count the join keys and then
    to join. A key with more than ``1 / HOT_KEYS`` of the rows is salted in proportion to its share,
    and its lookup rows are replicated for each salt.
    """
    on = list(on)
    if lookup.is_small:
        return df.join(with_join_hint(lookup), on, how)

    salt_col = unique_column_name("salt", df, lookup.frame)
    hot_keys = with_join_hint(
        _find_hot_keys(df, on).renamed(**{salt_col: "struct(key, n_salts)"})
    )
    is_hot_key = F.xxhash64(*on) == F.col(salt_col)["key"]
    left, right = (
        side.join(hot_keys, is_hot_key, "left") for side in (df, lookup.frame)
    )
    n_salts = F.coalesce(F.col(salt_col)["n_salts"], F.lit(1))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    left = left.withColumn(salt_col, F.pmod(F.spark_partition_id(), n_salts))
    right = right.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*on, salt_col], how).drop(salt_col)


def join_group_column(
    df: DataFrame, group_df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``column`` from ``group_df``, which has one row per group, or one row if ``by`` is empty."""
    if by:
        return join_lookup(df, group_df.select(*by, column), by)
    return df.withColumn(column, group_df.select(column).scalar())


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> Measured:
    """Return ``(key, n_salts)`` for the hashes of the hot keys; there are fewer than ``HOT_KEYS``."""
    key_counts = materialize(
        df.select(F.xxhash64(*on).alias("key")).groupBy("key").count()
    )
    with_total = join_group_column(
        key_counts, key_counts.selectExpr("sum(count) AS total"), "total"
    )
    salt_counts = with_total.selectExpr(
        "key", f"int(ceil(count / total * {HOT_KEYS})) AS n_salts"
    )
    return checkpoint_and_measure(salt_counts.where("n_salts > 1"))
