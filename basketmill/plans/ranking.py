"""Ranking and running totals that avoid sorting a whole table or a skewed group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 16


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark plans this as a window group limit (for ``n`` up to 1,000 by default): each task keeps
    only its local top ``n`` per group, which shrinks skewed groups before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {int(n)}")


def with_running_totals(
    df: DataFrame,
    count_col: str,
    totals: Mapping[str, str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add running totals in descending order of ``count_col``, whose values must be positive.

    ``totals`` maps each new column to the SQL expression to sum; ``tiebreakers`` orders equal
    counts. Rows are partitioned into logarithmic bands, about a thousand at most. Each band's
    subtotal is added to every lower band as an offset row, so bands can be summed independently.
    """
    banded = df.selectExpr(
        "*",
        *(f"CAST({expr} AS bigint) AS {name}" for name, expr in totals.items()),
        f"CAST(log2({count_col}) * {BANDS_PER_DOUBLING} AS int) AS band",
    )
    sum_exprs = [F.sum(name).alias(name) for name in totals]
    offsets = (
        banded.groupBy("band")
        .agg(*sum_exprs)
        .selectExpr("explode(slice(sequence(0, band), 1, band)) AS band", *totals)
    )
    running_window = (
        Window.partitionBy("band")
        .orderBy(F.desc_nulls_first(count_col), *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .where(f"{count_col} IS NOT NULL")
        .drop("band")
    )
