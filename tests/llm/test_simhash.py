import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from basketmill.llm import simhash
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    ascii_lower,
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if distance(a, b) <= 2:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    doc_ids = [doc_id for doc_id, _ in rows]
    rows_with_ids = [(i, fp) for i, fp in zip(doc_ids, fingerprints) if i is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, fp in rows_with_ids if fp in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in zip(doc_ids, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return successive two-word truncations of a text, case variants and unrelated texts."""
    words = generate_text(3000, seed=1).split()
    truncated_texts = [" ".join(words[: 3000 - 2 * i]) for i in range(40)]
    return make_edge_case_rows(
        [
            *truncated_texts,
            generate_text(50),
            generate_text(50).upper(),
            "a b c d",
            generate_text(80, seed=2),
        ]
    )


def test_groups_match_brute_force(spark, rows):
    expected = brute_force_groups(rows)
    first_fingerprint = expected[0][1]
    assert any(
        group_id == 0 and distance(fp, first_fingerprint) > 2
        for _, fp, group_id in expected
    )
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_row_counts(groups_df) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(rows, brute_force_groups(rows))
        if doc_id == group_id
    }
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        representatives
    )


def test_deduplicates_skewed_group_without_broadcast(spark, broadcast_limit):
    broadcast_limit(0)
    docs = make_documents(
        spark, [generate_text(30, seed=i % 3 and i) for i in range(60)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs).select("doc_id")
    assert collect_row_counts(deduplicated_df) == Counter(
        (i,) for i in range(60) if i == 0 or i % 3
    )


@pytest.mark.parametrize("size", [1, 5])
def test_supports_custom_shingle_sizes(spark, size):
    texts = ["", "a", "a b c d", "a b c d e", generate_text(40)]
    fingerprints_df = simhash.compute_fingerprints(
        make_documents(spark, texts), size
    ).select("doc_id", "fingerprint")
    assert dict(fingerprints_df.collect()) == {
        i: brute_force_fingerprint(t, size) for i, t in enumerate(texts)
    }


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 256), (2, 12), (5, 40)])
def test_neighbour_search_finds_all_pairs_even_in_oversized_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(3)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [0, 1, 5, 9, 17, 30, 31, 32, 33, 47, 48, 62, 63]
    fingerprints = {
        to_signed_int64(
            center ^ sum(1 << b for b in rng.sample(bit_positions, rng.randint(0, 5)))
        )
        for center in centers * 150
    }
    fingerprints_df = create_local_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    adjacency_lists = simhash.find_near_neighbours(
        fingerprints_df, max_distance, bucket_size
    ).collect()
    assert max(len(neighbours) for _, neighbours in adjacency_lists) <= bucket_size
    assert {
        (low, high) for high, neighbours in adjacency_lists for low in neighbours
    } == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).count() == 0
