import math
from collections import Counter

from basketmill.operators.entropy_bins import fit_entropy_bins
from basketmill.plans.sizing import create_local_df
from basketmill.queries import features
from basketmill.queries.tables import COLLISION_FEATURES
from tests.helpers import INF, NAN, collect_sorted_rows


def entropy(points: list[tuple]) -> tuple[float, int]:
    counts = Counter(label for _, label in points).values()
    return sum(n / len(points) * math.log2(len(points) / n) for n in counts), len(
        counts
    )


def brute_force_split(points: list[tuple]) -> list[list[tuple]]:
    n, (parent_entropy, n_classes) = len(points), entropy(points)
    gains = {
        i: parent_entropy
        - (i * entropy(points[:i])[0] + (n - i) * entropy(points[i:])[0]) / n
        for i in range(1, n)
        if points[i - 1][0] < points[i][0]
    }
    if not gains:
        return [points]
    split_idx = min(
        i for i, gain in gains.items() if gain >= max(gains.values()) - 1e-12
    )
    child_term = math.prod(entropy(points[:split_idx])) + math.prod(
        entropy(points[split_idx:])
    )
    if (
        n * gains[split_idx]
        <= math.log2(n - 1)
        + math.log2(3**n_classes - 2)
        - n_classes * parent_entropy
        + child_term
    ):
        return [points]
    return brute_force_split(points[:split_idx]) + brute_force_split(points[split_idx:])


def brute_force_bins(rows: list, names: list[str]) -> list[tuple]:
    bins = []
    for name in names:
        valid_rows = (
            row for row in rows if row.label in (0, 1) and row[name] is not None
        )
        points = sorted(
            (row[name], row.label) for row in valid_rows if not math.isnan(row[name])
        )
        for i, bin_points in enumerate(brute_force_split(points) if points else []):
            bins.append(
                (
                    name,
                    i,
                    bin_points[0][0],
                    bin_points[-1][0],
                    len(bin_points),
                    sum(p[1] for p in bin_points),
                )
            )
    return sorted(bins)


def test_entropy_bins_handle_alternating_labels_ties_and_invalid_values(spark):
    rows = [
        (float(i // 60 % 2), float(i // 2), (-1.0) ** i * 0.0, None) for i in range(240)
    ]
    rows += [
        (1.0, INF, NAN, NAN),
        (0.0, -INF, None, None),
        (None, 1.0, 1.0, 1.0),
        (0.5, 1, 1, 1),
    ]
    df = create_local_df(
        spark, rows, "label double, striped double, flat double, void double"
    )
    actual = collect_sorted_rows(fit_entropy_bins(df, df.columns[1:], "label"))
    assert actual == brute_force_bins(df.collect(), df.columns[1:])
    assert [row[:2] for row in actual] == [
        ("flat", 0),
        *(("striped", i) for i in range(4)),
    ]


def test_entropy_bins_match_brute_force_on_collisions_table(spark, tables):
    rows = spark.read.parquet(f"{tables('sf0.001')}/collisions.parquet").collect()
    actual = collect_sorted_rows(features.label_aware_bins(spark, tables("sf0.001")))
    assert actual == brute_force_bins(rows, COLLISION_FEATURES)
