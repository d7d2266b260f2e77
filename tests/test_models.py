import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest

from basketmill import fit_bins
from basketmill.kernels.patterns import seed_costs
from basketmill.models import clusters
from basketmill.models.bayes import fit_naive_bayes
from basketmill.models.clusters import fit_clusters
from basketmill.models.code_table import summarize_by_compression
from basketmill.models.discriminant import fit_discriminant
from basketmill.models.outliers import outlier_scores
from basketmill.models.rule_classifier import fit_rule_classifier
from basketmill.plans.sizing import create_local_df
from basketmill.queries import predictions
from tests.helpers import (
    NAN,
    as_set,
    brute_force_frequent,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)

LABELLED_SCHEMA = "id int, label double, x double, y double"


def area_under_curve(scored: pd.DataFrame) -> float:
    n_positives = int(scored.label.sum())
    rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scored) - n_positives)
    )


def test_outlier_scores_match_brute_force(spark, either_path):
    baskets = random_baskets(60)
    frequent = brute_force_frequent(baskets, 0.15)
    expected = []
    for tid, basket in enumerate(baskets):
        itemsets = [
            items for k in (1, 2) for items in combinations(sorted(as_set(basket)), k)
        ]
        counts = [frequent[items] for items in itemsets if items in frequent]
        expected.append(
            (tid, len(counts), len(itemsets) - len(counts), sum(counts) / len(baskets))
        )
    assert (
        collect_sorted_rows(
            outlier_scores(make_transactions(spark, baskets), ["tid"], 0.15)
        )
        == expected
    )


def test_rule_classifier_uses_strongest_rule_or_returns_null(spark, either_path):
    points = (
        [(1.0, 0.0, 0.0)] * 2
        + [(0.0, 0.0, 1.0)] * 2
        + [(1.0, 0.0, 2.0), (0.0, 0.0, 2.0)]
    )
    train_df = create_local_df(
        spark, [(0, *point) for point in [*points, (0.5, 0.0, 0.0)]], LABELLED_SCHEMA
    )
    model = fit_rule_classifier(train_df, fit_bins(train_df, ["x", "y"]), "label", 0.3)
    test_rows = [
        (1, None, None, 0.0),
        (2, None, 9.0, 1.0),
        (3, None, 0.0, 2.0),
        (4, None, NAN, 9.0),
    ]
    assert collect_sorted_rows(
        model.predict(create_local_df(spark, test_rows, LABELLED_SCHEMA), ["id"])
    ) == [
        (1, ["x_q0", "y_q0"], 1, 1.0),
        (2, ["y_q1"], 0, 1.0),
        (3, ["x_q0"], 0, 0.5),
        (4, None, None, None),
    ]


def test_naive_bayes_breaks_ties_by_smallest_label(spark, either_path):
    rows = [(0, "b", 0), (1, "B", 0), (2, "c", 1), (3, "c", 1), (4, None, None)]
    df = create_local_df(spark, rows, "id int, target string, x int")
    model = fit_naive_bayes(df, fit_bins(df, ["x"]), "target")
    posterior_x0 = (2 / 11) / (4 / 11 + 2 / 12)
    posterior_x1 = (6 / 12) / (2 / 11 + 6 / 12)
    expected = [("c", posterior_x1) if x else ("B", posterior_x0) for _, _, x in rows]
    assert collect_sorted_rows(model.predict(df, ["id"])) == [
        (i, label, pytest.approx(probability))
        for i, (label, probability) in enumerate(expected)
    ]


def test_models_return_defaults_without_training_rows(spark):
    df = create_local_df(spark, [(1, None, 1.0, None)], LABELLED_SCHEMA)
    bins = fit_bins(df, ["x", "y"])
    bayes = fit_naive_bayes(df, bins, "label")
    assert collect_sorted_rows(bayes.predict(df, ["id"])) == [(1, None, None)]
    assert collect_sorted_rows(
        fit_discriminant(df, bins, "label", 0.1).score(df, ["id"])
    ) == [(1, 0.5)]
    classifier = fit_rule_classifier(df, bins, "label", 0.1)
    assert collect_sorted_rows(classifier.predict(df, ["id"])) == [
        (1, None, None, None)
    ]


def test_discriminant_learns_xor_label_from_pairwise_interactions(spark):
    rng = random.Random(4)
    points = [(rng.random(), rng.random()) for _ in range(1500)]
    rows = [(i, float((x > 0.5) != (y > 0.5)), x, y) for i, (x, y) in enumerate(points)]
    df = create_local_df(spark, [*rows, (9999, 0.0, None, NAN)], LABELLED_SCHEMA)
    train_df = df.where("id < 1000")
    test_df = df.where("id >= 1000")
    model = fit_discriminant(
        train_df, fit_bins(train_df, ["x", "y"], n_bins=4), "label", 0.01
    )
    scored = model.score(test_df, ["label"]).toArrow().to_pandas()
    assert scored.score.between(0, 1).all() and area_under_curve(scored) > 0.95


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.55), ("sf0.1", 0.71)])
def test_collision_model_meets_min_auc_on_holdout(spark, tables, scale, floor):
    collisions = pd.read_parquet(f"{tables(scale)}/collisions.parquet")
    scores = (
        predictions.collision_label_model(spark, tables(scale)).toArrow().to_pandas()
    )
    train_mask = collisions.label.isin([0, 1]) & (collisions.recorded_at < "2025-03-01")
    assert sorted(scores.row_no) == sorted(collisions.row_no[~train_mask])
    assert area_under_curve(scores.merge(collisions).dropna(subset="label")) >= floor


def test_direct_and_iterative_solvers_fit_all_interaction_terms(spark, broadcast_limit):
    """Labels alternate over an 18x18 grid of bins, so all 324 bin pairs are predictive."""
    grid_df = spark.range(324 * 20).selectExpr(
        "id", "id % 18 AS x", "id DIV 18 % 18 AS y"
    )
    df = grid_df.selectExpr("*", "IF(id < 200, 1, (x + y) % 2) AS label").coalesce(1)
    bins = fit_bins(df, ["x", "y"], n_bins=18)
    direct = fit_discriminant(df, bins, "label", 0.001)
    assert len(direct.terms) == 36 + 324
    broadcast_limit(100_000)
    iterative = fit_discriminant(df, bins, "label", 0.001)
    assert iterative.weights == pytest.approx(direct.weights, abs=1e-6)


def test_scores_are_independent_of_holdout_labels_and_row_order(
    spark, tables, tmp_path
):
    collisions = spark.read.parquet(f"{tables('sf0.001')}/collisions.parquet")
    flipped_label_expr = f"IF({predictions.IS_TRAINING_ROW}, label, 1 - label) AS label"
    modified_df = collisions.selectExpr(
        "* EXCEPT (label)", flipped_label_expr
    ).repartition(3)
    modified_df.write.parquet(f"{tmp_path}/collisions.parquet")
    expected = collect_sorted_rows(
        predictions.collision_label_model(spark, tables("sf0.001"))
    )
    assert (
        collect_sorted_rows(predictions.collision_label_model(spark, str(tmp_path)))
        == expected
    )


def verified_total_distance(
    items_by_tid: dict[int, set], assignments: list[tuple]
) -> int:
    """Return the total distance, verifying distances and convergence against recomputed centres."""
    members = defaultdict(list)
    for tid, cluster, _ in assignments:
        members[cluster].append(items_by_tid[tid])
    centres = {
        cluster: get_majority_items(baskets) for cluster, baskets in members.items()
    }
    assert sorted(tid for tid, _, _ in assignments) == sorted(items_by_tid)
    assert all(
        len(items_by_tid[tid] ^ centres[cluster]) == dist
        for tid, cluster, dist in assignments
    )
    misassigned = [
        any(len(items_by_tid[tid] ^ c) < dist for c in centres.values())
        for tid, _, dist in assignments
    ]
    assert sum(misassigned) <= 0.01 * len(items_by_tid)
    return sum(dist for _, _, dist in assignments)


def get_majority_items(baskets: list[set]) -> set:
    counts = Counter(item for basket in baskets for item in basket)
    return {item for item, count in counts.items() if 2 * count > len(baskets)}


@pytest.mark.parametrize(
    "baskets", [random_baskets(150), [["a"], ["a", "a"]], [None], []]
)
def test_clustering_converges_on_edge_case_inputs(spark, baskets):
    transactions = make_transactions(spark, baskets)
    clustering = fit_clusters(transactions, 4)
    assignments = collect_sorted_rows(clustering.assign(transactions, ["tid"]))
    verified_total_distance(dict(enumerate(map(as_set, baskets))), assignments)
    sizes = Counter(cluster for _, cluster, _ in assignments)
    assert collect_sorted_rows(clustering.describe(spark).drop("centre")) == sorted(
        sizes.items()
    )


def test_seed_candidates_are_scored_on_all_rows():
    baskets = random_baskets(300)
    candidates = [sorted(as_set(basket)) for basket in baskets[-6:]]
    batches = [pa.record_batch({"items": baskets[i : i + 200]}) for i in (0, 200)]
    for seed_indices in ([], [1, 3]):
        [costs] = seed_costs(batches, pa.array(candidates), seed_indices)
        assert costs["cost"].to_pylist() == [
            sum(
                min(
                    len(as_set(basket) ^ set(candidates[j])) for j in [i, *seed_indices]
                )
                for basket in baskets
            )
            for i in range(6)
        ]


def test_clustering_reseeds_when_distance_target_is_missed(spark, monkeypatch):
    seeds_by_attempt = [[["a"]], [["a"], ["b"]]]
    monkeypatch.setattr(
        clusters, "_choose_seeds", lambda _df, _n, attempt: seeds_by_attempt[attempt]
    )
    clustering = fit_clusters(
        make_transactions(spark, [["a"], ["b"]] * 5 + [["a", "c"]]), 2
    )
    assert (clustering.centres, clustering.total_distance) == ([["a"], ["b"]], 1)


def test_product_clusters_outperform_single_cluster_baseline(spark, tables):
    transactions = spark.read.parquet(
        f"{tables('sf0.01')}/product_transactions.parquet"
    )
    items_by_tid = {tid: as_set(items) for tid, items in transactions.collect()}
    assignments = collect_sorted_rows(
        predictions.transaction_clusters(spark, tables("sf0.01"))
    )
    centre = get_majority_items(list(items_by_tid.values()))
    baseline_distance = sum(len(basket ^ centre) for basket in items_by_tid.values())
    assert (
        verified_total_distance(items_by_tid, assignments) <= 0.97 * baseline_distance
    )


def test_compression_finds_known_patterns_and_reports_correct_size_ratio(spark):
    baskets = (
        [list("abcd")] * 300
        + [["p0", "", "p0", None]] * 200
        + [["z"]] * 100
        + [None, []]
    )
    summary = collect_sorted_rows(
        summarize_by_compression(make_transactions(spark, baskets), 0.05)
    )

    def compute_encoded_bits(*usages):
        return sum(n * math.log2(sum(usages) / n) for n in usages)

    ratio = pytest.approx(
        (compute_encoded_bits(300, 200, 100) + 6 * 32)
        / compute_encoded_bits(300, 300, 300, 300, 200, 200, 100)
    )
    assert summary == [
        (1, list("abcd"), 4, 300, 1200 / 1700, ratio),
        (2, ["", "p0"], 2, 200, 400 / 1700, ratio),
    ]


def test_compression_continues_while_min_gain_is_met(spark):
    long_pattern = [f"{i:02d}" for i in range(40)]
    baskets = [long_pattern] * 400 + [["z"]] * 100
    summary = summarize_by_compression(
        make_transactions(spark, baskets), 0.05, min_gain=0.001
    )
    assert collect_sorted_rows(summary.select("items", "usage")) == [
        (long_pattern, 400)
    ]


def test_product_summary_is_compact_and_contains_only_observed_itemsets(spark, tables):
    transactions = spark.read.parquet(
        f"{tables('sf0.001')}/product_transactions.parquet"
    )
    baskets = [as_set(row.items) for row in transactions.collect()]
    summary = predictions.itemset_summary_by_compression(
        spark, tables("sf0.001")
    ).collect()
    assert 0 < len(summary) < len(set().union(*baskets)) and summary[0].size_ratio < 0.7
    assert all(
        0 < row.usage <= sum(basket >= set(row.items) for basket in baskets)
        for row in summary
    )
