import math
import random

import pytest

from basketmill import (
    as_itemsets,
    count_itemsets,
    fit_bins,
    select_features,
    to_transactions,
)
from basketmill.operators import quantiles
from basketmill.operators.bin_analysis import bin_histogram
from basketmill.operators.binning import expand_vector_column
from basketmill.operators.counting import count_binned
from basketmill.plans.sizing import create_local_df
from basketmill.sources.cuts import read_bins, write_bins
from tests.helpers import (
    INF,
    NAN,
    assert_near_decile,
    collect_counts,
    collect_sorted_rows,
    sorted_valid_values,
)

SCHEMA = "id int, x double, z double, c double, n double"
FEATURES = ["x", "z", "c", "n"]


@pytest.fixture(scope="module")
def table(spark):
    zero_inflated = [0.0] * 7 + [1.0, 2.0, 9.0]
    return create_local_df(
        spark, [(i, i + 1.0, zero_inflated[i], 5.0, None) for i in range(10)], SCHEMA
    )


@pytest.fixture(scope="module")
def bins(table):
    return fit_bins(table, FEATURES)


@pytest.fixture(scope="module")
def odd_rows(spark):
    values = [None, NAN, -5.0, 99.0, INF, -INF, 3.0, -0.0]
    return create_local_df(
        spark, [(i, v, v, v, v) for i, v in enumerate(values)], SCHEMA
    )


@pytest.fixture(scope="module")
def awkward_columns():
    rng = random.Random(1)
    extremes = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        1.0,
    ]
    samplers = {
        "normal": lambda: rng.gauss(0, 1),
        "narrow": lambda: 1e9 + rng.random() * 1e-3,
        "hot": lambda: 7.0 if rng.random() < 0.34 else rng.uniform(6.999, 7.001),
        "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "extreme": lambda: rng.choice(extremes),
    }
    return {name: [sample() for _ in range(3001)] for name, sample in samplers.items()}


def df_from_columns(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_df(spark, list(zip(*columns.values())), schema)


@pytest.mark.parametrize("sortable", [1, 1 << 20])
def test_exact_cuts_match_a_full_sort(spark, awkward_columns, monkeypatch, sortable):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", sortable)
    monkeypatch.setattr(quantiles, "FINE_CELLS", 64)
    for fit in fit_bins(
        df_from_columns(spark, awkward_columns), list(awkward_columns)
    ).fitted:
        sorted_values = sorted_valid_values(awkward_columns[fit.feature])
        assert fit.n_values == len(sorted_values)
        assert fit.cuts == tuple(
            sorted_values[-(-i * len(sorted_values) // 10) - 1] for i in range(1, 10)
        )
        assert all(math.copysign(1, cut) == 1 for cut in fit.cuts if cut == 0)


@pytest.mark.parametrize("rel_error", [0.001, 0.2])
def test_approximate_cuts_meet_error_bound_and_ignore_row_order(
    spark, awkward_columns, rel_error
):
    df = df_from_columns(spark, awkward_columns)
    features = list(awkward_columns)
    bins = fit_bins(df, features, rel_error=rel_error)
    assert bins == fit_bins(df.orderBy("normal"), features, rel_error=rel_error)
    for fit in bins.fitted:
        assert len(fit.cuts) == 9 and list(fit.cuts) == sorted(fit.cuts)
        for i, cut in enumerate(fit.cuts, 1):
            assert_near_decile(
                sorted_valid_values(awkward_columns[fit.feature]), i, cut, rel_error
            )


@pytest.mark.parametrize(
    ("ties", "top_labels"), [("merge", [1, 2, 3]), ("keep", [7, 8, 9])]
)
def test_value_equal_to_cut_point_is_assigned_to_lower_bin(
    table, bins, ties, top_labels
):
    expected_z_labels = [0] * 7 + top_labels
    binned_df = bins.with_ties(ties).assign(table, ["id"])
    assert collect_sorted_rows(binned_df) == [
        (i, i, expected_z_labels[i], 0, 0) for i in range(10)
    ]


def test_null_maps_to_lowest_bin_and_nan_to_highest(bins, odd_rows):
    encoded = [items for _, items in collect_sorted_rows(bins.encode(odd_rows, ["id"]))]
    assert [items[0] for items in encoded] == [
        f"x_q{label}" for label in (0, 9, 0, 9, 9, 0, 2, 0)
    ]
    assert encoded[1] == ["x_q9", "z_q3", "c_q1", "n_q0"]


def test_encode_count_binned_and_histogram_agree(table, bins, odd_rows):
    df = table.union(odd_rows)
    unmerged_bins = bins.with_ties("keep")
    expected = collect_counts(as_itemsets(count_itemsets(unmerged_bins.encode(df))))
    assert collect_counts(as_itemsets(count_binned(df, unmerged_bins))) == expected
    histogram = bin_histogram(df, unmerged_bins).collect()
    bin_counts = {(f"{row.feature}_q{row.bin_kept}",): row.n_rows for row in histogram}
    assert bin_counts == {
        items: freq for items, freq in expected.items() if len(items) == 1
    }


def test_selects_only_non_decimal_numeric_features_and_escapes_column_names(spark):
    df = spark.sql("SELECT 1Y `a.b`, 2F `it``s`, 3BD d, true t, 's' s, 4L label, 5 id")
    assert select_features(df, ["label", "id"]).dtypes == [
        ("a.b", "double"),
        ("it`s", "double"),
    ]
    assert collect_sorted_rows(to_transactions(df, ["label"], keep=["id"])) == [
        (5, ["a.b_q0", "it`s_q0"])
    ]


def test_bins_round_trip_through_json(spark, odd_rows, tmp_path):
    bins = fit_bins(odd_rows, FEATURES, n_bins=7, ties="keep")
    write_bins(spark, bins, str(tmp_path / "cuts.json"))
    assert read_bins(spark, str(tmp_path / "cuts.json")) == bins
    assert bins.encode(odd_rows.where("id = 5")).first().items[0] == "x_q0"


def test_variable_length_vectors_expand_to_null_padded_columns(spark):
    vectors = create_local_df(
        spark, [([1.0],), (None,), ([2.0, None, 3.0],)], "v array<float>"
    )
    expected = [(None, None, None), (1.0, None, None), (2.0, None, 3.0)]
    assert collect_sorted_rows(expand_vector_column(vectors, "v")) == expected


def test_table_without_features_has_no_itemsets(spark):
    expanded_df = expand_vector_column(
        create_local_df(spark, [(None,), ([],)], "v array<float>"), "v"
    )
    assert (
        as_itemsets(count_binned(expanded_df, fit_bins(expanded_df, []))).collect()
        == []
    )
