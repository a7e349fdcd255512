"""Compute the text statistics used by the quality rules, one batch of texts at a time."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairfunnel.llm.arrays import (
    changes,
    coverage_mask,
    from_binary,
    argsort_hashes,
    parent_indices,
)
from fairfunnel.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    iter_ngram_hashes,
    split_words,
    count_remaining_words,
)

REPEAT_WINDOW, SHORT_WORD_BYTES = 5, 3

_SYMBOLS = b"#*$%&|<>"
# The bytes included in each character count. A code point is counted by its UTF-8 leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITESPACE and byte & 0xC0 != 0x80
    ),
    "n_symbols": _SYMBOLS,
    "n_punctuation": string.punctuation.encode().translate(None, _SYMBOLS),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}

STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_short_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` of each text. Texts must be non-null."""
    words = split_words(texts)
    data, offsets = from_binary(texts)
    raw = data.tobytes()

    def count_bytes(byte_set: bytes) -> np.ndarray:
        is_match = np.frombuffer(
            raw.translate(bytes(byte in byte_set for byte in range(256))) + b"\0",
            np.uint8,
        )
        return np.add.reduceat(is_match, offsets[:-1], dtype=np.int64) * (
            np.diff(offsets) > 0
        )

    columns = [
        np.diff(words.bounds),
        *map(count_bytes, _COUNTED_BYTES.values()),
        _count_per_text(words, words.lengths <= SHORT_WORD_BYTES),
        *_count_lines(texts),
        _count_per_text(words, _in_repeated_window(words)),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_per_text(words: TokenizedTexts, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines of each text, and how many of them duplicate an earlier line."""
    lines = split_words(texts, b"\n")
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )[lines.ids]
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(parent_indices(lines.bounds) << 32 | lines.ids, return_index=True)[1]
    ] = False
    return _count_per_text(lines, has_word), _count_per_text(lines, is_duplicate)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a ``REPEAT_WINDOW``-gram that occurs more than once in the same text."""
    *_, ngram_hashes = iter_ngram_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(count_remaining_words(words.bounds) >= REPEAT_WINDOW)
    keys = (ngram_hashes + parent_indices(words.bounds).astype(np.uint64))[starts]
    order = argsort_hashes(keys)
    is_first = np.append(changes(keys[order]), True)
    return coverage_mask(
        starts[order[~(is_first[:-1] & is_first[1:])]], REPEAT_WINDOW, len(ngram_hashes)
    )
