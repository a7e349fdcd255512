"""Split a batch of texts into words and hash their n-grams, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    to_binary,
)

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_BYTES = 48


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    bounds: np.ndarray
    # The offset and length of each word within its text, in UTF-8 bytes.
    starts: np.ndarray
    lengths: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return hash_values(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence, in order."""
        return self.vocabulary_hashes()[self.ids]

    def per_label(
        self, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Re-encode the words so that texts with different ``labels``, such as languages, share no ids.

        Returns the new id of each word occurrence, and the label and original id for each new id.
        """
        label_word_keys = pa.array(
            np.repeat(labels.astype(np.int64), np.diff(self.bounds)) << 32 | self.ids
        )
        encoded = label_word_keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        return (
            encoded.indices.to_numpy(),
            distinct_keys >> 32,
            distinct_keys & 0xFFFFFFFF,
        )


def hash_values(values: pa.BinaryArray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    digests = (
        xxhash.xxh3_64_intdigest(value, seed)
        for value in values.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(digests, np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * _MULTIPLIER
    return values ^ values >> np.uint64(32)


def hash_bytes(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash non-null string or binary values to 64 bits. Faster than ``hash_values`` for millions of short values."""
    data, offsets = from_binary(values)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(lengths.astype(np.uint64) + np.uint64(seed << 32))
    active = np.flatnonzero(lengths <= _SHORT_BYTES)
    for bytes_read in range(0, _SHORT_BYTES, 8):
        active = active[lengths[active] > bytes_read]
        excess_bits = (8 * np.maximum(bytes_read + 8 - lengths[active], 0)).astype(
            np.uint64
        )
        hashes[active] = mix64(
            hashes[active] + (uint64_view[offsets[active] + bytes_read] << excess_bits)
        )
    long_indices = np.flatnonzero(lengths > _SHORT_BYTES)
    hashes[long_indices] = hash_values(values.take(long_indices), seed)
    return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split non-null texts on runs of the given ASCII separators. ``lower`` lowercases ASCII letters only."""
    data, offsets = from_binary(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    encoded = to_binary(
        np.frombuffer(raw.translate(None, separators), np.uint8),
        lengths_to_offsets(lengths),
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts - offsets[parent_indices(bounds)],
        lengths,
    )


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """Count the words from each word, inclusive, to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def iter_ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each word, for n from 1 to ``max_n``.

    An n-gram lies within a single text only where ``count_remaining_words`` is at least n.
    """
    ngram_hashes = word_hashes
    yield ngram_hashes
    for offset in range(1, max_n):
        ngram_hashes = ngram_hashes * _MULTIPLIER
        ngram_hashes[:-offset] += word_hashes[offset:]
        yield ngram_hashes
