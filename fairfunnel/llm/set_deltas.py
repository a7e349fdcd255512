"""Compute intersection sizes between sets that are delta-encoded against an anchor set."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fairfunnel.llm.arrays import from_lists, parent_indices

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Tile:
    """Sets encoded against one anchor. Set ``rows[i]`` has ``elements[i]`` added (sign 1) or removed (sign -1)."""

    anchor: np.ndarray
    set_ids: np.ndarray
    n_copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    elements: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Tile":
        members = row["members"].values
        added, added_offsets = from_lists(members.field("added"))
        removed, removed_offsets = from_lists(members.field("removed"))
        return cls(
            row["anchor"].values.to_numpy(),
            *(
                members.field(name).to_numpy()
                for name in ("set_id", "n_copies", "size")
            ),
            rows=np.concatenate(
                [parent_indices(added_offsets), parent_indices(removed_offsets)]
            ),
            elements=np.concatenate([added, removed]),
            signs=np.repeat([1, -1], [len(added), len(removed)]),
        )

    def gain_over_anchor(self, target: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with ``target``, minus that of the anchor."""
        return np.bincount(
            self.rows, self.signs * np.isin(self.elements, target), len(self.sizes)
        ).astype(np.int64)

    def sign_matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return a sign matrix with a row per set and a column per element of ``columns``, which must be sorted."""
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        mask = np.isin(self.elements, columns)
        matrix[self.rows[mask], np.searchsorted(columns, self.elements[mask])] = (
            self.signs[mask]
        )
        return matrix


def compute_intersection_sizes(left: Tile, right: Tile) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets of ``left`` and ``right``.

    Using indicator vectors, ``(P + a) @ (Q + b) = P @ Q + a @ Q + P @ b + a @ b`` for anchors P, Q and deltas a, b.
    """
    anchor_overlap = len(np.intersect1d(left.anchor, right.anchor, assume_unique=True))
    result = (
        anchor_overlap
        + left.gain_over_anchor(right.anchor)[:, None]
        + right.gain_over_anchor(left.anchor)
    )
    shared_elements = np.intersect1d(left.elements, right.elements)
    for start in range(0, len(shared_elements), _COLUMN_BATCH_SIZE):
        columns = shared_elements[start : start + _COLUMN_BATCH_SIZE]
        result += (left.sign_matrix(columns) @ right.sign_matrix(columns).T).astype(
            np.int64
        )
    return result


def label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node id in its connected component. Rows are numbered first, then columns."""
    n_rows = len(adjacency)
    n_nodes = sum(adjacency.shape)
    labels = np.arange(n_nodes)
    while True:
        column_labels = np.minimum(
            labels[n_rows:],
            np.where(adjacency, labels[:n_rows, None], n_nodes).min(axis=0),
        )
        row_labels = np.minimum(
            labels[:n_rows], np.where(adjacency, column_labels, n_nodes).min(axis=1)
        )
        new_labels = np.concatenate([row_labels, column_labels])
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
