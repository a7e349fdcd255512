"""A bidirectional FM-index over word ids, which counts all short n-grams of a text at once.

An n-gram is represented by two intervals of sorted rotations: one for the text and one for the reversed text. The
Burrows-Wheeler transform (BWT) symbols in the first interval are the n-gram's left extensions, and those in the
second are its right extensions. Each extension updates both intervals, so the next can go in either direction.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
)

# Delimits word sequences. It never appears in an n-gram.
SEPARATOR = 0

_LOW_32_BITS_MASK = 0xFFFFFFFF


class NGrams(NamedTuple):
    """Distinct n-grams of one length: a row of ``symbols`` each, their counts, and the starts of both intervals."""

    symbols: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols)))
        & _LOW_32_BITS_MASK
    )


def burrows_wheeler(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute the BWT of ``text``, sorting rotations by only their first ``depth`` symbols."""
    rotations = np.arange(len(text))
    for offset in reversed(range(depth)):
        rotations = rotations[_stable_argsort(np.roll(text, -offset)[rotations])]
    return np.roll(text, 1)[rotations]


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping: for each row, the number of smaller symbols in the BWT plus its own symbol's rank."""
    mapping = np.empty(len(bwt), np.int32)
    mapping[_stable_argsort(bwt)] = np.arange(len(bwt), dtype=np.int32)
    return mapping


class BidirectionalIndex:
    """Indexes a text of non-negative symbols that ends in ``SEPARATOR``, for n-grams of up to ``longest`` symbols.

    The text itself is not stored. Rotations are sorted only to depth ``longest - 1``, the longest n-gram to extend.
    """

    def __init__(self, text: np.ndarray, longest: int):
        self.longest = longest
        self._first_column = np.sort(text)
        self._leftward = _last_to_first(burrows_wheeler(text, longest - 1))
        self._rightward = _last_to_first(burrows_wheeler(text[::-1], longest - 1))

    def empty_gram(self) -> NGrams:
        """Return the empty n-gram, whose intervals span all rows."""
        start = np.zeros(1, np.int64)
        return NGrams(
            np.empty((1, 0), self._first_column.dtype),
            start + len(self._first_column),
            start,
            start,
        )

    def extend_left(self, grams: NGrams) -> NGrams:
        """Return every n-gram in the text that extends one of ``grams`` by one symbol to the left."""
        parents, symbols, counts, forward, offsets = self._split(
            self._leftward, grams.forward, grams.counts
        )
        extended = np.column_stack([symbols, grams.symbols[parents]])
        return NGrams(extended, counts, forward, grams.backward[parents] + offsets)

    def extend_right(self, grams: NGrams) -> NGrams:
        """Return every n-gram in the text that extends one of ``grams`` by one symbol to the right."""
        parents, symbols, counts, backward, offsets = self._split(
            self._rightward, grams.backward, grams.counts
        )
        extended = np.column_stack([grams.symbols[parents], symbols])
        return NGrams(extended, counts, grams.forward[parents] + offsets, backward)

    def levels(self) -> Iterator[NGrams]:
        """Yield all n-grams for n from 1 to ``longest``, alternating left and right extensions."""
        grams = self.empty_gram()
        for length in range(self.longest):
            grams = self.extend_right(grams) if length % 2 else self.extend_left(grams)
            yield grams

    def _split(
        self, lf_mapping: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split intervals by their BWT symbols in one direction.

        Returns each subinterval's parent index, symbol, size, LF-mapped start row and offset. The offset is the
        number of parent rows with smaller symbols, which locates the subinterval in the opposite direction.
        """
        bounds = lengths_to_offsets(sizes)
        parents = parent_indices(bounds)
        mapped = (
            np.sort(parents << 32 | lf_mapping[concat_ranges(starts, sizes)])
            & _LOW_32_BITS_MASK
        )
        symbols = self._first_column[mapped]
        group_starts = np.flatnonzero(changes(parents, symbols))
        counts = np.diff(group_starts, append=len(mapped))
        is_word = symbols[group_starts] != SEPARATOR
        group_starts = group_starts[is_word]
        return (
            parents[group_starts],
            symbols[group_starts],
            counts[is_word],
            mapped[group_starts],
            group_starts - bounds[parents[group_starts]],
        )
