"""Frequent-pattern outlier scores (He, Xu, Huang and Deng, 2005)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import build_output_schema
from basketmill.kernels.scoring import sum_held_counts
from basketmill.models.lookup import (
    can_broadcast_matrix,
    join_row_itemsets,
    matrix_indices,
)
from basketmill.operators.counting import Layout
from basketmill.operators.frequent import frequent_itemsets, count_rows
from basketmill.plans.joins import join_group_column
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import Measured, checkpoint_and_measure


def outlier_scores(
    transactions: DataFrame,
    key: Sequence[str],
    min_sup: float,
    layout: Layout = "sparse",
) -> DataFrame:
    """Return ``(*key, n_frequent, n_rare, score)`` per row. ``key`` must be unique.

    ``score`` sums the supports of the frequent items and pairs that a row contains, so a low score
    indicates a row with unusual combinations.
    """
    frequent = checkpoint_and_measure(
        frequent_itemsets(transactions, min_sup, layout=layout)
    )
    if can_broadcast_matrix(frequent, frequent.frame.where("k = 1").count()):
        sums = _sum_by_matrix(transactions, frequent, key)
    else:
        sums = (
            join_row_itemsets(transactions, frequent, key)
            .groupBy(*key)
            .agg(
                F.expr("count_if(size(items) > 0) AS n_held"),
                F.expr("count(freq) AS n_frequent"),
                F.expr("coalesce(sum(freq), 0) AS total"),
            )
        )
    return join_group_column(sums, count_rows(transactions), "m_rows").selectExpr(
        *key, "n_frequent", "n_held - n_frequent AS n_rare", "total / m_rows AS score"
    )


def _sum_by_matrix(
    transactions: DataFrame, frequent: Measured, key: Sequence[str]
) -> DataFrame:
    table = frequent.frame.toArrow()
    names = pc.unique(pc.list_flatten(table["items"]))
    counts = np.zeros((len(names), len(names)))
    counts[matrix_indices(table, names)] = table["freq"].to_numpy()
    return repartition_if_small(transactions.select("items", *key)).mapInArrow(
        partial(sum_held_counts, names=names, counts=counts),
        build_output_schema(
            transactions, key, "n_held bigint, n_frequent bigint, total bigint"
        ),
    )
