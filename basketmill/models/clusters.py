"""K-modes clustering of transactions, with one representative itemset per cluster."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.items import canonical_itemset
from basketmill.functions.schemas import build_output_schema
from basketmill.kernels.patterns import assign_nearest, count_by_nearest, seed_costs
from basketmill.plans.sizing import create_local_df
from basketmill.plans.workspace import materialize

log = logging.getLogger(__name__)

SEED_CANDIDATES_PER_CLUSTER = 24


@dataclass(frozen=True)
class Clustering:
    """A fitted k-modes model.

    Each row is assigned to its nearest seed. A cluster's centre consists of the items that occur in
    more than half of its rows.
    """

    seeds: list[list[str]]
    centres: list[list[str]]
    sizes: list[int]
    total_distance: int

    def assign(self, transactions: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, cluster, distance)``, with the distance to the cluster's centre."""
        return transactions.select(*key, "items").mapInArrow(
            partial(assign_nearest, seeds=self.seeds, centres=self.centres),
            build_output_schema(transactions, key, "cluster int, distance int"),
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``(cluster, centre, size)`` for each cluster."""
        rows = [(i, centre, self.sizes[i]) for i, centre in enumerate(self.centres)]
        return create_local_df(
            spark, rows, "cluster int, centre array<string>, size bigint"
        )


def fit_clusters(
    transactions: DataFrame,
    n_clusters: int,
    tolerance: float = 0.01,
    max_ratio: float = 0.97,
) -> Clustering:
    """Fit up to ``n_clusters``, iterating until under ``tolerance`` of rows would change cluster.

    The target total distance is at most ``max_ratio`` times that of a single cluster. Fitting
    restarts with new seeds until the target is met, and stops with a warning if a restart does not
    improve the result.
    """
    if n_clusters < 1:
        raise ValueError(f"n_clusters must be at least 1, not {n_clusters}")
    target = max_ratio * sum(
        row.distance for row in _update_centres(transactions, [[]], [[]])
    )
    seed_sets = (_choose_seeds(transactions, n_clusters, salt) for salt in count())
    trials = (_refine(transactions, seeds, tolerance) for seeds in seed_sets)
    best = next(trials)
    while best.total_distance > target:
        trial = next(trials)
        if trial.total_distance >= best.total_distance:
            log.warning(
                "clusters leave a distance of %d, above %d", best.total_distance, target
            )
            break
        best = trial
    return best


def _refine(
    transactions: DataFrame, seeds: list[list[str]], tolerance: float
) -> Clustering:
    """Run k-modes iterations from ``seeds`` until convergence.

    Each iteration is one pass that shuffles per-cluster item counts rather than rows. Only the
    centres are collected to the driver, and each is at most twice the average length of its rows.
    The total distance decreases whenever a row is reassigned, so the loop terminates.
    """
    model = _build_clustering(seeds, _update_centres(transactions, seeds, seeds))
    while True:
        clusters = _update_centres(transactions, model.centres, model.seeds)
        n_moved = sum(cluster.n_moved for cluster in clusters)
        if n_moved == 0 or n_moved < tolerance * sum(model.sizes):
            return model
        model = _build_clustering(model.centres, clusters)


def _build_clustering(seeds: list[list[str]], clusters: list[Row]) -> Clustering:
    return Clustering(
        [seeds[row.cluster] for row in clusters],
        [row.centre for row in clusters],
        [row.size for row in clusters],
        sum(row.distance for row in clusters),
    )


def _choose_seeds(
    transactions: DataFrame, n_clusters: int, salt: int
) -> list[list[str]]:
    """Sample candidates by hash, then greedily select the seeds that minimize total distance."""
    candidates = (
        transactions.withColumn("_lot", F.expr(f"xxhash64({salt}, *)"))
        .orderBy("_lot")
        .limit(n_clusters * SEED_CANDIDATES_PER_CLUSTER)
        .select(canonical_itemset().alias("items"))
        .toArrow()["items"]
        .combine_chunks()
    )
    selected, best_cost = [], None
    while len(selected) < min(n_clusters, len(candidates)):
        kernel = partial(seed_costs, candidates=candidates, picks=selected)
        costs = transactions.select("items").mapInArrow(
            kernel, "candidate bigint, cost bigint"
        )
        cost, index = min(
            row[::-1] for row in costs.groupBy("candidate").sum("cost").collect()
        )
        if cost == best_cost:
            break
        selected, best_cost = [*selected, index], cost
    return [candidates[index].as_py() for index in sorted(selected)]


def _update_centres(
    transactions: DataFrame, centres: list[list[str]], earlier: list[list[str]]
) -> list[Row]:
    """Assign each row to its nearest centre and recompute the centres.

    Returns ``(cluster, size, n_moved, distance, centre)`` for each non-empty cluster.
    """
    counts = materialize(
        transactions.select("items")
        .mapInArrow(
            partial(count_by_nearest, centres=centres, earlier=earlier),
            "cluster bigint, item string, freq bigint, n_moved bigint",
        )
        .groupBy("cluster", "item")
        .agg(F.sum("freq").alias("freq"), F.sum("n_moved").alias("n_moved"))
    )
    sizes = (
        counts.where("item IS NULL")
        .selectExpr("cluster", "freq AS size")
        .limit(len(centres))
    )
    clusters = (
        counts.join(F.broadcast(sizes), "cluster")
        .groupBy("cluster", "size")
        .agg(
            F.sum("n_moved").alias("n_moved"),
            F.expr("sum(least(freq, size - freq)) AS distance"),
            F.expr(
                "sort_array(collect_list(item) FILTER (WHERE 2 * freq > size)) AS centre"
            ),
        )
    )
    return sorted(clusters.collect())
