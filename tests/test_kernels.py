"""Property-based tests for the executor-side kernels, run on small inputs without a SparkSession."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketmill.kernels import bitmaps, incidence, pairs, patterns
from tests.helpers import EDGE_CASE_ITEMS, as_set, brute_force_counts, random_baskets

itemsets = st.lists(
    st.sampled_from(EDGE_CASE_ITEMS), min_size=1, max_size=4, unique=True
)
basket_strategy = st.none() | st.lists(
    st.none() | st.sampled_from(EDGE_CASE_ITEMS), max_size=8
)
baskets_strategy = st.lists(basket_strategy, min_size=1, max_size=80)
fast_settings = settings(deadline=None, max_examples=40, database=None)


def make_arrow_table(baskets: list) -> pa.Table:
    return pa.table({"items": pa.array(baskets, pa.list_(pa.string()))})


def sum_batches(batches, column: str = "freq") -> Counter:
    totals = Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[
            tuple(i for i in (row["item_a"], row["item_b"]) if i is not None)
        ] += row[column]
    return totals


@fast_settings
@given(baskets_strategy, st.booleans(), st.booleans())
def test_both_pair_counting_methods_are_exact_across_batches(
    baskets, repeats, enumerate_pairs
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pairs, "MAX_GRAM_ITEMS", -1 if enumerate_pairs else 100)
        patch.setattr(pairs, "PAIRS_AT_ONCE", 16)
        patch.setattr(incidence, "MATRIX_CELLS", 64)
        batches = make_arrow_table(baskets).to_batches(7)
        counts = sum_batches(
            pairs.count_batches(batches, incidence.from_items, [], repeats)
        )
    assert dict(counts) == {
        (): len(baskets),
        **brute_force_counts(baskets, repeats=repeats),
    }


def test_counts_beyond_single_precision_stay_exact():
    batches = make_arrow_table([["a"] * 4099 + ["b"] * 4099]).to_batches()
    assert (
        sum_batches(pairs.count_batches(batches, incidence.from_items, [], True))[
            "a", "b"
        ]
        == 4099**2
    )


def test_lossy_count_bounds_contain_exact_counts(monkeypatch):
    monkeypatch.setattr(incidence, "SLAB_BYTES", 1)
    baskets = random_baskets(1000)
    output_batches = list(
        pairs.lossy_pair_counts(make_arrow_table(baskets).to_batches(100), error=0.03)
    )
    freq = sum_batches(output_batches)
    slack = sum_batches(output_batches, "slack")
    exact_counts = {
        items: count
        for items, count in brute_force_counts(baskets).items()
        if len(items) == 2
    }
    assert slack[()] <= 0.03 * len(baskets)
    assert any(freq[pair] < count for pair, count in exact_counts.items())
    for pair, count in exact_counts.items():
        assert freq[pair] <= count <= freq[pair] + slack[()] - slack[pair]


def mine_family(
    baskets: list, names: list[str], family: bitmaps.CandidateFamily
) -> dict:
    vocabulary = pa.array(names)
    blocks = list(
        bitmaps.pack_blocks(
            make_arrow_table(baskets).to_batches(70), vocabulary, block_rows=200
        )
    )
    partial_counts = [
        p
        for block in blocks
        for p in bitmaps.count_families([block], [family], len(names))
    ]
    frequent_batches = bitmaps.frequent_candidates(
        partial_counts, [family], vocabulary, threshold=1
    )
    return {
        tuple(sorted(row["path"])): row["freq"]
        for batch in frequent_batches
        for row in batch.to_pylist()
    }


@fast_settings
@given(baskets_strategy, st.integers(2, 5))
def test_bitmaps_count_all_subsets_up_to_depth(baskets, depth):
    family = bitmaps.CandidateFamily([], list(range(len(EDGE_CASE_ITEMS))), depth)
    expected = {
        items: n
        for items, n in brute_force_counts(baskets, depth).items()
        if len(items) > 1
    }
    assert mine_family(baskets, EDGE_CASE_ITEMS, family) == expected


@fast_settings
@given(baskets_strategy, st.integers(2, 3), st.sampled_from([0, 100]))
def test_bitmap_counting_handles_prefix_missing_from_block(
    baskets, depth, compression_threshold
):
    family = bitmaps.CandidateFamily([0], list(range(1, len(EDGE_CASE_ITEMS))), depth)
    counts = brute_force_counts(baskets, depth + 1)
    expected = {
        items: n
        for items, n in counts.items()
        if len(items) > 2 and EDGE_CASE_ITEMS[0] in items
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bitmaps, "COMPRESS_FROM_MEMBERS", compression_threshold)
        assert mine_family(baskets, EDGE_CASE_ITEMS, family) == expected


def test_large_candidate_family_with_rare_prefix_is_counted_on_matching_rows():
    names = [f"{i:03d}" for i in range(120)]
    baskets = [
        [names[(tid * step) % 120] for step in (1, 7, 11, 18, 30)] for tid in range(700)
    ]
    expected = {
        s: n
        for s, n in brute_force_counts(baskets, 3).items()
        if len(s) == 3 and "006" in s
    }
    family = bitmaps.CandidateFamily([6], [i for i in range(120) if i != 6], 2)
    assert expected and mine_family(baskets, names, family) == expected


@fast_settings
@given(baskets_strategy, st.lists(itemsets, min_size=1, max_size=3))
def test_distance_equals_symmetric_difference_size(baskets, centers):
    distances = patterns.distances(
        incidence.from_items(make_arrow_table(baskets)), centers
    )
    assert distances.tolist() == [
        [len(as_set(basket) ^ set(c)) for c in centers] for basket in baskets
    ]


@fast_settings
@given(baskets_strategy, st.lists(itemsets, max_size=4))
def test_cover_encodes_each_basket_item_exactly_once(baskets, code_table):
    cover = patterns.from_cover(make_arrow_table(baskets), code_table)
    decoded = [[] for _ in baskets]
    for row_idx, symbol in zip(cover.rows, cover.names.take(cover.codes).to_pylist()):
        is_item = symbol.startswith(patterns.ITEM_MARK)
        decoded[row_idx] += [symbol[1:]] if is_item else code_table[int(symbol[1:])]
    assert [sorted(items) for items in decoded] == [
        sorted(as_set(basket)) for basket in baskets
    ]
