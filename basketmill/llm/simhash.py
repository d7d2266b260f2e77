"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Two fingerprints that differ in few bits are nearly equal in at least one of their segments
(Norouzi, Punjani and Fleet, 2012), so each segment is indexed in its own hash table. For each
fingerprint, the search enumerates a small Hamming ball around each segment, probes those buckets
and verifies the full Hamming distance to each candidate. There are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are searched recursively on their
remaining bits instead of being scanned, so no probe returns more than ``max_bucket_size``
fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.literals import array_literal
from basketmill.llm import batches
from basketmill.llm.documents import drop_rows, keep_rows, row_key, select_texts
from basketmill.operators.components import contract_to_stars
from basketmill.plans.joins import join_lookup, join_with_skew_handling
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize, materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 256
HASH_SEED = 42

_ALL_BITS = -1
_BUCKET_KEY = ["free_bits", "bucket"]
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class _ProbeStep(NamedTuple):
    """A probe that fixes one segment of the free bits and reduces the radius by its bit flips."""

    from_bits: int
    from_radius: int
    flips: int
    to_bits: int
    to_radius: int


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, row_key, fingerprint bigint)`` for every row.

    Words lie between ASCII white space, with A-Z in lower case. A bit is set if it is set in the
    XXH64 of more than half of the shingles, repeats included; a tie gives 0. A text of fewer than
    ``shingle_words`` words is one shingle, and a text without words has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    rows = select_texts(docs, row_key())
    schema = f"{rows.drop('text').schema.toDDL()}, fingerprint bigint"
    return rows.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component; it is null only if all of its ids are null.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    groups = _duplicate_groups(fingerprints, max_distance).select(
        "fingerprint", "first_id"
    )
    return join_lookup(fingerprints, groups, ["fingerprint"], "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(first_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group.

    Ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    members = materialize(
        join_lookup(
            fingerprints, _duplicate_groups(fingerprints, max_distance), ["fingerprint"]
        )
        .groupBy("root", "row_key")
        .agg(F.expr("count(*) AS n_rows"))
    )
    best_sql = "min(struct(row_key.doc_id IS NULL, row_key, n_rows)) AS best"
    canonical = (
        members.groupBy("root")
        .agg(F.expr(best_sql))
        .select("best.row_key", "best.n_rows")
    )
    deduplicated = drop_rows(
        docs, members.join(canonical.where("n_rows = 1"), "row_key", "anti")
    )
    duplicate_keys = canonical.where("n_rows > 1")
    if duplicate_keys.isEmpty():
        return deduplicated
    return deduplicated.union(
        keep_rows(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def find_near_neighbours(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, neighbours)``, listing smaller fingerprints within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is read several times. A fingerprint may
    have multiple output rows, which together contain all of its smaller neighbours.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31 bits, not {max_distance}")
    entries = fingerprints.selectExpr("fingerprint", f"{_ALL_BITS}L AS free_bits")
    probes = entries.selectExpr(
        "*", "fingerprint AS target", f"{max_distance} AS radius"
    )
    searches, neighbours = {(_ALL_BITS, max_distance)}, None
    while True:
        steps = [step for search in searches for step in _hamming_ball_steps(*search)]
        entries, probes = _index_entries(entries, steps), _route_probes(probes, steps)
        sizes = entries.where("free_bits != 0").groupBy(*_BUCKET_KEY).count()
        oversized = checkpoint_and_measure(
            sizes.where(f"count > {max_bucket_size}").select(*_BUCKET_KEY)
        )
        within_limit = (
            join_with_skew_handling(df, oversized, _BUCKET_KEY, "anti")
            for df in (entries, probes)
        )
        verified = _fetch_and_verify(*within_limit, max_distance)
        neighbours = verified if neighbours is None else neighbours.union(verified)
        if not oversized.rows:
            return neighbours
        entries, probes = (
            materialize(join_with_skew_handling(df, oversized, _BUCKET_KEY, "semi"))
            for df in (entries, probes)
        )
        searches = {(step.to_bits, step.to_radius) for step in steps}


def _duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, root, first_id)`` for fingerprints in groups with multiple rows."""
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.expr("count(*) AS n_rows")
        ),
        "distinct-fingerprints",
    )
    neighbours = find_near_neighbours(distinct, max_distance)
    edges = neighbours.mapInArrow(_spanning_edges, "high long, low long")
    components = contract_to_stars(checkpoint_and_measure(edges.distinct())).selectExpr(
        "explode(array(high, low)) AS fingerprint", "low AS root"
    )
    members = materialize(
        distinct.unionByName(components, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "n_rows", "root")))
        .where("n_rows > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "doc_id", "coalesce(root, fingerprint) AS root")
    )
    min_ids = members.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return join_lookup(members.drop("doc_id"), min_ids, ["root"])


def _hamming_ball_steps(free_bits: int, radius: int) -> Iterator[_ProbeStep]:
    """Yield a probe step for each bucket needed to search ``free_bits`` within ``radius``.

    With ``radius = segment_radius * n_segments + remainder``, a neighbour is within
    ``segment_radius`` bits in one of the first ``remainder + 1`` segments, or within
    ``segment_radius - 1`` in one of the others.
    """
    bits = [
        -(1 << 63) if i == 63 else 1 << i
        for i in range(63, -1, -1)
        if free_bits >> i & 1
    ]
    n_segments = min(len(bits), max(2, radius // 2 + 1))
    for j in range(n_segments):
        segment = bits[len(bits) * j // n_segments : len(bits) * (j + 1) // n_segments]
        segment_radius, remainder = divmod(radius, n_segments)
        for n_flips in range(segment_radius + (j <= remainder)):
            for flips in combinations(segment, n_flips):
                remaining_bits = free_bits & ~sum(segment)
                yield _ProbeStep(
                    free_bits, radius, sum(flips), remaining_bits, radius - n_flips
                )


def _index_entries(entries: DataFrame, steps: list[_ProbeStep]) -> DataFrame:
    """Assign each entry to one bucket per segment of its free bits."""
    segment_steps = {(step.from_bits, step.to_bits): step for step in steps}.values()
    return _explode_steps(
        entries, segment_steps, "step.from_bits = free_bits"
    ).selectExpr(
        "fingerprint", "to_bits AS free_bits", "fingerprint & ~to_bits AS bucket"
    )


def _route_probes(probes: DataFrame, steps: list[_ProbeStep]) -> DataFrame:
    """Route each probe to the buckets in its Hamming balls that may hold a smaller fingerprint."""
    exploded = _explode_steps(
        probes, steps, "step.from_bits = free_bits AND step.from_radius = radius"
    )
    bucket_lower_bound = "bucket | (free_bits & shiftleft(1L, 63))"
    return exploded.selectExpr(
        "fingerprint",
        "to_bits AS free_bits",
        "(target ^ flips) & ~to_bits AS bucket",
        "target ^ flips AS target",
        "to_radius AS radius",
    ).where(f"({bucket_lower_bound}) < fingerprint")


def _explode_steps(
    rows: DataFrame, steps: Iterable[_ProbeStep], predicate: str
) -> DataFrame:
    fields = ", ".join(f"{name}: bigint" for name in _ProbeStep._fields)
    steps_array = array_literal(
        [step._asdict() for step in steps], f"array<struct<{fields}>>"
    )
    return rows.withColumn("steps", steps_array).selectExpr(
        *rows.columns, f"inline_outer(filter(steps, step -> {predicate}))"
    )


def _fetch_and_verify(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    buckets = entries.groupBy(*_BUCKET_KEY).agg(
        F.collect_set("fingerprint").alias("members")
    )
    is_neighbour = (
        f"member < fingerprint AND bit_count(member ^ fingerprint) <= {max_distance}"
    )
    return (
        probes.join(buckets.hint("merge"), _BUCKET_KEY)
        .selectExpr(
            "fingerprint", f"filter(members, member -> {is_neighbour}) AS neighbours"
        )
        .where("size(neighbours) > 0")
    )


def _spanning_edges(lists: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of neighbour lists to node-to-root edges, preserving connectivity."""
    for batch in lists:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["neighbours"]))
        pairs = np.stack([sources.to_numpy(), batch["neighbours"].flatten().to_numpy()])
        nodes, edges = np.unique(pairs, return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def _fingerprint_batches(
    rows: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows, max_bytes=batches.SLAB_BYTES // 4):
        shingles, row_indices = _shingles(batch["text"], shingle_words)
        fingerprints = _majority_bits(
            batches.hashes(shingles, HASH_SEED), row_indices, len(batch)
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _shingles(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles as space-separated words, along with the row index of each."""
    words, rows = batches.split_words(pc.ascii_lower(texts.cast(pa.string())))
    n_windows = max(0, len(words) - size + 1)
    windows = pc.binary_join_element_wise(
        *(words[i : i + n_windows] for i in range(size)), " "
    )
    is_same_row = rows[:n_windows] == rows[len(rows) - n_windows :]

    is_short = np.bincount(rows)[rows] < size
    starts = batches.run_starts(rows[is_short])
    short_texts = pa.ListArray.from_arrays(
        [*starts, is_short.sum()], words.filter(is_short)
    )
    return (
        pa.concat_arrays(
            [windows.filter(is_same_row), pc.binary_join(short_texts, " ")]
        ),
        np.concatenate([rows[:n_windows][is_same_row], rows[is_short][starts]]),
    )


def _majority_bits(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, counted one byte at a time."""
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=n_rows * 256).reshape(n_rows, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.bincount(rows, minlength=n_rows)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
