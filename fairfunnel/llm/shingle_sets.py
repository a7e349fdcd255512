"""Convert documents to shingle sets, sorted by ascending document frequency for prefix filtering."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    argsort_hashes,
    parent_indices,
    to_lists,
)
from fairfunnel.llm.gram_counts import Block, join_counts, store_corpus
from fairfunnel.llm.words import iter_ngram_hashes, count_remaining_words
from fairfunnel.sources.filesystem import Location

_N_BANDS, _HASHES_PER_BAND = 8, 2
_PERMUTATIONS = (
    np.random.default_rng(0).integers(
        1 << 64, size=(_N_BANDS, _HASHES_PER_BAND), dtype=np.uint64
    )
    | 1
)

_SHINGLE_SETS_SCHEMA = "doc_id long, size long, digest binary, shared array<long>, bands array<long>, typicality double"

Number = TypeVar("Number", np.ndarray, Column)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity threshold, stored as an integer ratio to avoid rounding errors in comparisons."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def met(self, overlap: Number, size: Number, other_size: Number) -> Number:
        """Return whether two sets with the given sizes and ``overlap`` common elements meet the threshold."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Threshold, folder: Location
) -> DataFrame:
    """Return one row per document with the ``size`` and ``digest`` of its shingle set.

    ``shared`` lists the shingles that also occur in other documents, by ascending document frequency. It is
    empty if there are too few to meet the threshold, which prunes most documents. Similar sets match in
    many MinHash ``bands``, and the most central of them has the highest ``typicality``.
    """
    corpus = store_corpus(docs, folder)
    compute_features = partial(_describe, width=width, threshold=threshold)
    return join_counts(
        corpus,
        corpus,
        lambda block: _extract_shingles(block, width)[0],
        compute_features,
        _SHINGLE_SETS_SCHEMA,
        grams_per_word=1,
        folder=folder,
    )


def _extract_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle, document index) pairs sorted by shingle. A short text yields a single shingle."""
    doc_idx = parent_indices(block.bounds)
    n_remaining = count_remaining_words(block.bounds)
    shingle_widths = np.minimum(np.diff(block.bounds), width)[doc_idx]
    shingles = np.zeros(len(doc_idx), np.uint64)
    for n, ngram_hashes in enumerate(iter_ngram_hashes(block.words, width), 1):
        np.copyto(shingles, ngram_hashes, where=shingle_widths == n)
    starts = np.flatnonzero(n_remaining >= shingle_widths)
    starts = starts[argsort_hashes(shingles[starts])]
    starts = starts[changes(shingles[starts], doc_idx[starts])]
    return shingles[starts], doc_idx[starts]


def _describe(
    block: Block, counts: np.ndarray, width: int, threshold: Threshold
) -> pa.Table:
    shingles, doc_idx = _extract_shingles(block, width)
    doc_freq = counts[np.cumsum(changes(shingles)) - 1]
    n_docs = len(block.doc_ids)
    set_sizes = np.bincount(doc_idx, minlength=n_docs)
    n_shared = np.bincount(doc_idx[doc_freq > 1], minlength=n_docs)
    n_shared[~threshold.met(n_shared, set_sizes, n_shared)] = 0

    shared_idx = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[doc_idx])
    shared_idx = shared_idx[np.lexsort((doc_freq[shared_idx], doc_idx[shared_idx]))]
    shared = shingles[shared_idx]
    offsets = lengths_to_offsets(n_shared)
    unshared_hash_sums = np.zeros(n_docs, np.uint64)
    np.add.at(unshared_hash_sums, doc_idx[doc_freq == 1], shingles[doc_freq == 1])
    digests = [
        xxhash.xxh3_128_digest(shared[start:stop], int(seed)) if start < stop else None
        for start, stop, seed in zip(
            offsets[:-1], offsets[1:], unshared_hash_sums, strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": set_sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_lists(shared.view(np.int64), offsets),
            "bands": to_lists(
                _compute_minhash_bands(shared, offsets[:-1][n_shared > 0]),
                lengths_to_offsets((n_shared > 0) * _N_BANDS),
            ),
            "typicality": np.bincount(
                doc_idx[shared_idx], np.log(doc_freq[shared_idx]), n_docs
            )
            / np.maximum(set_sizes, 1),
        }
    )


def _compute_minhash_bands(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a flat array of MinHash bands for the shingle sets at offsets ``starts``."""
    bands = [
        sum(np.minimum.reduceat(shingles * factor, starts) for factor in band)
        for band in _PERMUTATIONS
    ]
    return np.stack(bands, axis=1).ravel().view(np.int64)
