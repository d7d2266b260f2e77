import numpy as np
import pytest

from basketmill.llm import batches
from basketmill.llm.sorted_lists import SortedListCodec


def verified_packed_size(lists: list[np.ndarray], n_bytes) -> int:
    """Assert that each list decodes from its own row alone, and return the packed size in bytes."""
    sizes = np.array([len(values) for values in lists])
    columns = SortedListCodec(sizes, n_bytes).pack(np.concatenate(lists))
    for i, (values, width) in enumerate(
        zip(lists, np.broadcast_to(n_bytes, len(lists)))
    ):
        row_buffers = {
            name: batches.raw_bytes(column[i : i + 1])[1]
            for name, column in columns.items()
        }
        np.testing.assert_array_equal(
            SortedListCodec(sizes[i : i + 1], width).unpack(**row_buffers), values
        )
    return sum(column.nbytes for column in columns.values())


def random_sorted_array(size: int, n_bytes: int) -> np.ndarray:
    return np.sort(
        np.random.default_rng(size).integers(256**n_bytes, size=size, dtype=np.uint64)
    )


@pytest.mark.parametrize("n_bytes", [5, 8])
@pytest.mark.parametrize("size", [0, 1, 31, 32, 8191, 8192])
def test_lists_round_trip_with_duplicates_and_extreme_values(size, n_bytes):
    extremes = [np.full(size, value, np.uint64) for value in (256**n_bytes - 1, 0)]
    verified_packed_size(
        [
            *extremes,
            random_sorted_array(size, n_bytes),
            random_sorted_array(3, n_bytes),
        ],
        n_bytes,
    )


def test_lists_round_trip_with_mixed_byte_widths():
    verified_packed_size(
        [
            random_sorted_array(100, 8),
            random_sorted_array(9000, 5),
            random_sorted_array(2, 8),
        ],
        np.array([8, 5, 8]),
    )


def test_longer_lists_need_fewer_bytes_per_value():
    short, long = (
        verified_packed_size([random_sorted_array(size, 5)], 5) / size
        for size in (300, 30_000)
    )
    assert long < 3.5 < short < 4.3
