"""Count the rows that differ from their group's mode within a task, for multiple groupings at once."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

COUNTS_SCHEMA = "number long, n_rows long, n_groups long, n_others long"

# The group-by columns, and the value column to count within each group.
Grouping = tuple[tuple[str, ...], str]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode each value as its dictionary index, using -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)


def _assign_group_ids(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group IDs of the rows that are non-null in all of the encoded columns."""
    row_indices = np.flatnonzero(
        np.logical_and.reduce([column >= 0 for column in columns])
    )
    group_ids = columns[0][row_indices]
    for column in columns[1:]:
        group_ids = _dictionary_encode(
            pa.array(group_ids * len(column) + column[row_indices])
        )
    return row_indices, group_ids


def _find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def _get_mode_counts(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the frequency of the mode for each group that has a non-null value."""
    value_bits = int(values.max(initial=0)).bit_length()
    packed = (group_ids << value_bits | values)[values >= 0]
    packed = np.sort(
        packed.astype(np.uint32) if packed.max(initial=0) < 1 << 32 else packed
    )
    bounds = _find_run_bounds(packed)
    return np.maximum.reduceat(
        np.diff(bounds), _find_run_bounds(packed[bounds[:-1]] >> value_bits)[:-1]
    )


def count_minority_rows(
    groupings: Sequence[Grouping], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield one ``COUNTS_SCHEMA`` row per grouping, with the grouping's index in ``number``.

    Each grouping ignores rows that have a null in any of its columns.
    """
    for batch in batches:
        encoded, counts = {
            name: _dictionary_encode(batch[name]) for name in batch.column_names
        }, []
        for group_cols, same_key_groupings in groupby(
            groupings, key=lambda grouping: grouping[0]
        ):
            rows, group_ids = _assign_group_ids([encoded[name] for name in group_cols])
            is_singleton = np.bincount(group_ids)[group_ids] == 1
            single_rows = rows[is_singleton]
            multi_rows = rows[~is_singleton]
            group_ids = group_ids[~is_singleton]
            for _, value_col in same_key_groupings:
                n_single = np.count_nonzero(encoded[value_col][single_rows] >= 0)
                values = encoded[value_col][multi_rows]
                n_multi = np.count_nonzero(values >= 0)
                mode_counts = _get_mode_counts(group_ids, values)
                counts.append(
                    (
                        len(counts),
                        n_single + n_multi,
                        n_single + len(mode_counts),
                        n_multi - mode_counts.sum(),
                    )
                )
        yield pa.record_batch(
            list(np.array(counts, np.int64).T),
            names=["number", "n_rows", "n_groups", "n_others"],
        )
