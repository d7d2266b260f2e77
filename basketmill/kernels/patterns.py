"""Compare a partition's rows with a few itemsets to find nearest centres and greedy covers."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketmill.kernels.incidence import Incidence, from_entries, from_items, from_lists

ITEM_MARK, PATTERN_MARK = "i", "p"

Itemsets = Sequence[Sequence[str]]


def distances(incidence: Incidence, centres: Itemsets) -> np.ndarray:
    """Return the ``(n_rows, n_centres)`` Hamming distances (symmetric difference sizes)."""
    row_sizes = np.bincount(incidence.rows, minlength=incidence.n_rows)
    columns = []
    for centre in centres:
        overlap = np.bincount(
            incidence.rows[_is_in(incidence, centre)], minlength=incidence.n_rows
        )
        columns.append(row_sizes + len(centre) - 2 * overlap)
    return np.column_stack(columns)


def seed_costs(
    batches: Iterable[pa.RecordBatch], candidates: pa.Array, picks: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(candidate, cost)`` for each candidate seed.

    ``cost`` sums each row's distance to its nearest seed if the candidate were added to ``picks``.
    """
    candidate_sets = from_lists(candidates).as_sets()
    candidate_matrix = np.vstack(list(candidate_sets.matrices(np.float32)))
    costs = np.zeros(len(candidates), np.int64)
    for batch in batches:
        costs += len(from_lists(batch["items"]).codes)
        for matrix in (
            from_lists(batch["items"], candidate_sets.names)
            .as_sets()
            .matrices(np.float32)
        ):
            partial_dist = (
                candidate_matrix.sum(1) - 2 * matrix @ candidate_matrix.T
            ).astype(np.int64)
            min_partial_dist = partial_dist[:, picks].min(
                1, keepdims=True, initial=candidate_matrix.shape[1]
            )
            costs += np.minimum(partial_dist, min_partial_dist).sum(0)
    yield pa.record_batch({"candidate": np.arange(len(costs)), "cost": costs})


def count_by_nearest(
    batches: Iterable[pa.RecordBatch], centres: Itemsets, earlier: Itemsets
) -> Iterator[pa.RecordBatch]:
    """Assign rows to their nearest centre and yield ``(cluster, item, freq, n_moved)`` counts.

    Where ``item`` is null, ``freq`` is the cluster's row count and ``n_moved`` is the number of
    those rows now strictly closer to it than to the cluster assigned by the ``earlier`` centres.
    """
    for batch in batches:
        incidence = from_lists(batch["items"])
        dist = distances(incidence, centres)
        nearest = dist.argmin(1)
        moved = dist[
            np.arange(len(dist)), distances(incidence, earlier).argmin(1)
        ] > dist.min(1)
        stride = len(incidence.names) + 1
        keys = np.concatenate(
            [nearest[incidence.rows] * stride + incidence.codes + 1, nearest * stride]
        )
        freq = np.bincount(keys)
        n_moved = np.bincount(nearest[moved] * stride, minlength=len(freq))
        nonzero = np.flatnonzero(freq)
        cluster, code = np.divmod(nonzero, stride)
        item = incidence.names.take(pa.array(code - 1, mask=code == 0))
        yield pa.record_batch(
            {
                "cluster": cluster,
                "item": item,
                "freq": freq[nonzero],
                "n_moved": n_moved[nonzero],
            }
        )


def assign_nearest(
    batches: Iterable[pa.RecordBatch], seeds: Itemsets, centres: Itemsets
) -> Iterator[pa.RecordBatch]:
    """Replace ``items`` with the nearest seed's ``cluster`` and the ``distance`` to its centre."""
    for batch in batches:
        incidence = from_lists(batch["items"])
        cluster = distances(incidence, seeds).argmin(1)
        distance = distances(incidence, centres)[np.arange(len(batch)), cluster]
        yield (
            batch.drop_columns("items")
            .append_column("cluster", pa.array(cluster, pa.int32()))
            .append_column("distance", pa.array(distance, pa.int32()))
        )


def from_cover(table: pa.Table, patterns: Itemsets) -> Incidence:
    """Build an incidence matrix of symbols by greedily covering each row with ``patterns``.

    Patterns are applied in order, each replacing its items in rows where all are still uncovered.
    A symbol is ``ITEM_MARK`` followed by an item, or ``PATTERN_MARK`` followed by a pattern index.
    """
    incidence = from_items(table)
    uncovered = np.ones(len(incidence.codes), bool)
    pattern_rows, pattern_codes = [], []
    for pattern_idx, pattern in enumerate(patterns):
        entries = np.flatnonzero(_is_in(incidence, pattern) & uncovered)
        is_match = np.bincount(
            incidence.rows[entries], minlength=incidence.n_rows
        ) == len(pattern)
        uncovered[entries[is_match[incidence.rows[entries]]]] = False
        pattern_rows.append(np.flatnonzero(is_match))
        pattern_codes.append(
            np.full(is_match.sum(), len(incidence.names) + pattern_idx)
        )
    item_symbols = pc.utf8_replace_slice(incidence.names, 0, 0, ITEM_MARK)
    pattern_symbols = pa.array(
        [f"{PATTERN_MARK}{i}" for i in range(len(patterns))], item_symbols.type
    )
    return from_entries(
        incidence.n_rows,
        pa.concat_arrays([item_symbols, pattern_symbols]),
        np.concatenate([incidence.rows[uncovered], *pattern_rows]),
        np.concatenate([incidence.codes[uncovered], *pattern_codes]),
    )


def _is_in(incidence: Incidence, itemset: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the entries whose item is in ``itemset``."""
    item_mask = pc.is_in(incidence.names, pa.array(itemset, incidence.names.type))
    return item_mask.to_numpy(zero_copy_only=False)[incidence.codes]
