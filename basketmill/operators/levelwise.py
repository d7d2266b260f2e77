"""Level-wise miner for exact frequent itemsets of any size, with an optional size limit.

This is also the correctness and performance baseline for the one-pass miner, as the two share no
pair-counting code. Unlike FP-Growth, it stops at the size limit instead of filtering afterwards,
and each task holds only a few blocks of rows, so wide, dense data does not exhaust memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.support import min_count
from basketmill.kernels.bitmaps import (
    CandidateFamily,
    count_cells,
    count_families,
    family_of,
    frequent_candidates,
    frequent_in_families,
    pack_blocks,
)
from basketmill.operators.compaction import compact_to_items
from basketmill.operators.counting import count_items
from basketmill.operators.projection import extend_projection, prune_projection, project
from basketmill.plans.partitioning import get_parallelism, repartition_if_small
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import materialize

# Per-row cost is quadratic in vocabulary size for bitmaps and in row length for joins. These limits
# mark where joins become faster, and cap a bitmap block at about 32 MB.
MAX_BITMAP_ITEMS = 4096
MIN_BITMAP_DENSITY = 1 / 512
MAX_BLOCK_ROWS = 60_000

LOOK_AHEAD_CANDIDATES = 4096
ROWS_PER_TASK = 20_000_000

_FOUND = "path array<string>, freq bigint, is_open boolean"


def all_frequent_itemsets(
    transactions: DataFrame, min_sup: float, max_k: int | None = None
) -> DataFrame:
    """Return ``(items, k, freq)`` for all itemsets up to size ``max_k`` that meet ``min_sup``."""
    if max_k is not None and max_k < 1:
        raise ValueError(f"max_k must be at least 1, not {max_k}")
    m_rows = transactions.count()
    threshold = max(1, min_count(min_sup, m_rows))
    items = checkpoint_and_measure(
        count_items(transactions).where(f"freq >= {threshold}")
    )
    return union_levels(
        mine_frequent_levels(transactions, items, m_rows, threshold, max_k)
    )


def mine_frequent_levels(
    transactions: DataFrame,
    items: Measured,
    m_rows: int,
    threshold: int,
    max_k: int | None,
) -> Iterator[DataFrame]:
    """Lazily mine and yield ``(items, freq)`` DataFrames, smaller itemsets first.

    ``items`` holds ``(item, freq)`` for the items that meet ``threshold``. If that vocabulary is
    small and dense enough, rows are packed into bitmaps once and later passes read only the
    bitmaps. Otherwise itemsets are extended with joins, which support any vocabulary size.
    """
    yield items.frame.selectExpr("array(item) AS items", "freq")
    max_k = min(max_k or items.rows, items.rows)
    if max_k < 2:
        return
    if items.is_small and items.rows <= MAX_BITMAP_ITEMS:
        sorted_items = items.frame.toArrow().sort_by(
            [("freq", "ascending"), ("item", "ascending")]
        )
        if (
            pc.sum(sorted_items["freq"]).as_py()
            >= MIN_BITMAP_DENSITY * items.rows * m_rows
        ):
            names = sorted_items["item"].combine_chunks()
            yield from _mine_levels_by_bitmaps(
                transactions, names, m_rows, threshold, max_k
            )
            return
    yield from _mine_levels_by_projection(transactions, items, threshold, max_k)


def union_levels(levels: Iterable[DataFrame]) -> DataFrame:
    """Union the output of ``mine_frequent_levels`` into one ``(items, k, freq)`` DataFrame."""
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "items", "size(items) AS k", "freq"
    )


def _mine_levels_by_bitmaps(
    transactions: DataFrame, names: pa.Array, m_rows: int, threshold: int, max_k: int
) -> Iterator[DataFrame]:
    block_rows = min(MAX_BLOCK_ROWS, m_rows // get_parallelism(transactions))
    pack = partial(pack_blocks, names=names, block_rows=block_rows)
    # If only one pass is needed, pack rows while counting to avoid a second Python worker per task.
    blocks = transactions.select("items")
    if max_k > 2:
        blocks = materialize(
            repartition_if_small(blocks.mapInArrow(pack, "bits binary"))
        )
        pack = None
    # Each task emits one count vector, so fewer, larger tasks keep the shuffle small.
    n_lanes = max(2 * get_parallelism(blocks), m_rows // ROWS_PER_TASK)
    blocks = blocks.coalesce(n_lanes)
    item_indices = {name: index for index, name in enumerate(names.to_pylist())}
    make_family = partial(
        family_of, places=item_indices, max_k=max_k, look_ahead=LOOK_AHEAD_CANDIDATES
    )

    families = [make_family([], list(item_indices))]
    while families:
        frequent = _count_pass(blocks, families, names, threshold, pack)
        yield frequent.selectExpr("sort_array(path) AS items", "freq")
        if all(f.depth >= min(len(f.members), max_k - len(f.prefix)) for f in families):
            return
        while not (next_families := _build_next_families(frequent, max_k)).is_small:
            frequent = _count_on_grid(
                _grid(blocks, n_lanes, next_families), make_family, names, threshold
            )
            yield frequent.selectExpr("sort_array(path) AS items", "freq")
        families = [
            make_family(**row) for row in next_families.frame.toArrow().to_pylist()
        ]


def _count_pass(
    blocks: DataFrame,
    families: list[CandidateFamily],
    names: pa.Array,
    threshold: int,
    pack: Callable | None,
) -> DataFrame:
    """Return ``(path, freq, is_open)`` for candidates in ``families`` that meet the threshold."""
    count_fn = partial(count_families, families=families, n_items=len(names), pack=pack)
    filter_fn = partial(
        frequent_candidates, families=families, names=names, threshold=threshold
    )
    return materialize(
        blocks.mapInArrow(count_fn, "start bigint, counts binary")
        .repartition("start")
        .mapInArrow(filter_fn, _FOUND)
    )


def _grid(blocks: DataFrame, n_lanes: int, families: Measured) -> DataFrame:
    """Hash-partition blocks by ``lane`` and families by ``chunk``, and replicate both over a grid.

    Each grid cell holds one chunk's families, followed by one lane's blocks.
    """
    n_chunks = min(
        families.rows, math.ceil(families.size_bytes / max(families.limit, 1))
    )
    replicated_families = families.frame.selectExpr(
        "*",
        f"pmod(xxhash64(prefix), {n_chunks}) AS chunk",
        f"explode(sequence(0, {n_lanes - 1})) AS lane",
    )
    replicated_blocks = blocks.selectExpr(
        "bits",
        f"pmod(xxhash64(bits), {n_lanes}) AS lane",
        f"explode(sequence(0, {n_chunks - 1})) AS chunk",
    )
    return (
        replicated_families.unionByName(replicated_blocks, allowMissingColumns=True)
        .selectExpr(f"chunk * {n_lanes} + lane AS cell", "prefix", "members", "bits")
        .repartitionById(n_lanes, F.expr(f"int(cell % {n_lanes})"))
        .sortWithinPartitions("cell", F.col("bits").isNotNull())
    )


def _count_on_grid(
    cells: DataFrame,
    family: Callable[..., CandidateFamily],
    names: pa.Array,
    threshold: int,
) -> DataFrame:
    """Count like ``_count_pass``, keeping families too large to broadcast on the executors."""
    count_fn = partial(count_cells, family=family, n_items=len(names))
    filter_fn = partial(
        frequent_in_families, family=family, names=names, threshold=threshold
    )
    return materialize(
        cells.mapInArrow(
            count_fn, "prefix array<string>, members array<string>, counts binary"
        )
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(filter_fn, _FOUND)
    )


def _build_next_families(frequent: DataFrame, max_k: int) -> Measured:
    """Group extendable itemsets by prefix and estimate their size, including counter memory."""
    families = (
        frequent.where(f"is_open AND size(path) < {max_k}")
        .groupBy(F.expr("slice(path, 1, size(path) - 1) AS prefix"))
        .agg(
            F.expr(
                "sort_array(collect_list((freq, element_at(path, -1) AS item))) AS ranked"
            )
        )
        .where("size(ranked) > 1")
        .selectExpr("prefix", "ranked.item AS members")
    )
    look_ahead = f"least(pow(2, size(members)), {LOOK_AHEAD_CANDIDATES})"
    counter_bytes = (
        f"8 * CAST(greatest(pow(size(members), 2) / 2, {look_ahead}) AS bigint)"
    )
    return checkpoint_and_measure(families, counter_bytes)


def _mine_levels_by_projection(
    transactions: DataFrame, items: Measured, threshold: int, max_k: int
) -> Iterator[DataFrame]:
    projected = extend_projection(
        project(materialize(compact_to_items(transactions, items)))
    )
    for k in range(2, max_k + 1):
        extended = extend_projection(projected)
        counts = extended.groupBy("items").agg(F.sum("weight").alias("freq"))
        level = materialize(counts.where(f"freq >= {threshold}"))
        yield level
        if k == max_k or level.isEmpty():
            return
        projected = prune_projection(extended, level)
