"""Byte-level BPE encoding and decoding, vectorised over all words in a batch of texts.

The symbols of a batch's distinct words are stored in one flat array. Each iteration merges the lowest-rank
pair in every word, then looks up only the pairs adjacent to a merge, by binary search over the sorted pair
keys. Fully merged words are removed from the array. A word longer than any token can have several merges
per iteration, provided they are too far apart to conflict.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, size
from tokenizers import Regex, normalizers

from fairfunnel.functions import ColumnOrName
from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    from_lists,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from fairfunnel.llm.execution import map_slices, map_texts

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that are split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using the same Unicode version as ``tokenizers``."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    valid_code_points = np.setdiff1d(
        np.arange(len(classes), dtype=np.int32),
        np.arange(0xD800, 0xE000),
        assume_unique=True,
    )
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        normalizer = normalizers.Replace(Regex(negated_pattern), "")
        for chunk in np.array_split(valid_code_points, 32):
            classes[
                _code_points(
                    normalizer.normalize_str(chunk.tobytes().decode("utf-32-le"))
                )
            ] = char_class
    return classes


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Visible bytes represent themselves; the rest use code points from 256."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or other options is supported"
        )


def _merge_conflict_radius(
    pair_keys: np.ndarray, merged_ids: np.ndarray, bytes_by_id: dict[int, bytes]
) -> int:
    """Return the maximum distance, in symbols, at which a lower-rank merge can consume one of a pair's symbols.

    A conflict requires a token spanning both pairs, so the longest token is an upper bound. If the vocabulary
    uses a token at a lower rank than the merge that creates it, merge order matters at any distance.
    """
    ranks = np.arange(len(pair_keys))
    creation_ranks = np.full(max(bytes_by_id) + 1, -1)
    np.maximum.at(creation_ranks, merged_ids, ranks)
    is_ordered = (
        np.maximum(
            creation_ranks[pair_keys >> 32], creation_ranks[pair_keys & 0xFFFFFFFF]
        )
        < ranks
    ).all()
    return max(map(len, bytes_by_id.values())) if is_ordered else sys.maxsize


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE encoder and decoder with an array-backed vocabulary."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.BinaryArray
    special_ids: dict[str, int]
    classes: np.ndarray
    reach: int

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Read a tokenizer in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_bytes())
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocabulary.items()
            if token not in special_ids
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [vocabulary[character] for character in byte_decoder], np.int64
            ),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged_ids=merged_ids,
            token_bytes=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 2)
                ]
            ),
            special_ids=special_ids,
            classes=_character_classes(),
            reach=_merge_conflict_radius(keys, merged_ids, bytes_by_id),
        )

    def encode(self, texts: pa.Array, match_special: bool = True) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        data, offsets = from_binary(texts)
        word_starts, special_ids_by_offset = self._word_starts(
            data, offsets, match_special
        )
        words = to_binary(data, np.append(word_starts, len(data))).dictionary_encode()
        ids, id_offsets = self._merge(*from_binary(words.dictionary))
        # Append special tokens after the words as single-id dictionary entries.
        dictionary_indices = words.indices.to_numpy().copy()
        dictionary_indices[
            np.searchsorted(word_starts, list(special_ids_by_offset))
        ] = len(words.dictionary) + np.arange(len(special_ids_by_offset))
        ids = np.append(ids, np.fromiter(special_ids_by_offset.values(), np.int32))
        id_offsets = np.append(
            id_offsets, id_offsets[-1] + 1 + np.arange(len(special_ids_by_offset))
        )
        tokens = to_lists(ids, id_offsets).take(dictionary_indices)
        return to_lists(
            tokens.flatten(),
            tokens.offsets.to_numpy()[np.searchsorted(word_starts, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each non-null list of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, id_offsets = from_lists(id_lists)
        unknown_id = len(self.token_bytes) - 1
        data, offsets = from_binary(
            self.token_bytes.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = to_binary(data, offsets[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_starts(
        self, data: np.ndarray, offsets: np.ndarray, match_special: bool
    ) -> tuple[np.ndarray, dict[int, int]]:
        """Return the byte offset of each word and a mapping from byte offset to special token id."""
        text = data.tobytes().decode()
        char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        boundaries = np.searchsorted(char_byte_offsets, offsets)
        special_matches = []
        if match_special and self.special_ids:
            pattern = re.compile(
                "|".join(
                    map(re.escape, sorted(self.special_ids, key=len, reverse=True))
                )
            )
            special_matches = [
                match
                for span in zip(boundaries, boundaries[1:], strict=False)
                for match in pattern.finditer(text, *span)
            ]
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[
            [
                *boundaries,
                *(position for match in special_matches for position in match.span()),
            ]
        ] = True
        code_points = _code_points(text)
        is_start = _split(code_points, self.classes[code_points], is_boundary)
        for match in special_matches:
            is_start[match.start() + 1 : match.end()] = False
        return char_byte_offsets[is_start], {
            char_byte_offsets[match.start()]: self.special_ids[match[0]]
            for match in special_matches
        }

    def _ranks(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        key_indices = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (
            (self.pair_keys[key_indices] == keys)
            & (word_indices[positions] == word_indices[next_positions])
            & (positions < next_positions)
        )
        return np.where(is_mergeable, self.pair_ranks[key_indices], _NO_MERGE)

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to a batch of words and return their token ids and per-word offsets."""
        symbols = self.byte_ids[data]
        word_indices = parent_indices(offsets)
        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_indices = [word_indices[:0]]
        while len(symbols):
            word_starts = np.flatnonzero(changes(word_indices))
            lengths = np.diff(word_starts, append=len(word_indices))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_indices.append(word_indices[~is_active])
            should_merge = is_active & (ranks == min_ranks)
            if (is_long := lengths > self.reach).any():
                long_word_positions = concat_ranges(
                    word_starts[is_long], lengths[is_long]
                )
                should_merge[long_word_positions] |= _safe_merge_mask(
                    ranks[long_word_positions], self.reach
                )
            pair_starts = _drop_overlapping_pairs(np.flatnonzero(should_merge))
            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            is_active[pair_starts + 1], ranks[pair_starts] = False, -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [merged_positions, np.maximum(merged_positions - 1, 0)]
            )
            ranks[stale_positions] = self._ranks(symbols, word_indices, stale_positions)
        word_indices = np.concatenate(finished_word_indices)
        ids = np.concatenate(finished_symbols)[np.argsort(word_indices, kind="stable")]
        return ids.astype(np.int32), lengths_to_offsets(
            np.bincount(word_indices, minlength=len(offsets) - 1)
        )


def _safe_merge_mask(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of pairs that are safe to merge because no lower-rank pair is within ``radius``.

    A run of identical pairs, as in "aaaa", merges left to right, so deferring one pair defers the rest of the run.
    """
    chunk_min_ranks = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, mode="edge"
    )
    window_min_ranks = np.minimum.reduce(
        [chunk_min_ranks[:-2], chunk_min_ranks[1:-1], chunk_min_ranks[2:]]
    )
    is_deferred = (ranks > np.repeat(window_min_ranks, radius)[: len(ranks)]) | (
        ranks == _NO_MERGE
    )
    run_ids = np.cumsum(changes(ranks))
    return np.maximum.accumulate(run_ids * is_deferred) < run_ids


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(changes(positions - index), index, 0))
    return positions[(index - run_start) % 2 == 0]


def _split(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Pre-tokenize text and return a mask of the characters that start a word. Words never cross a boundary.

    A word is a run of letters, digits, whitespace or other characters. The last whitespace character before
    a word is split off, and is attached to that word if it is a space. A word that begins with an apostrophe
    and a contraction suffix ends after the suffix.
    """
    is_start = is_boundary | np.append(changes(classes), True)
    last_spaces = np.flatnonzero((classes == _SPACE) & is_start[1:] & ~is_boundary[1:])
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start[:-1]


class Tokenizer:
    """BPE column functions. The vocabulary is broadcast, so only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._spark = spark
        self._codec = spark.sparkContext.broadcast(BytePairCodec.from_file(path))

    def encode(self, text: ColumnOrName = "text", match_special: bool = True) -> Column:
        """Encode text as token ids (empty for null). If ``match_special`` is false, special tokens are plain text."""
        codec = self._codec
        return map_texts(
            self._spark,
            lambda texts: codec.value.encode(texts, match_special),
            "array<int>",
            text,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. A null array is treated as empty, and null or unknown ids are skipped."""
        codec = self._codec
        non_null_ids = coalesce(array_compact(ids), array())
        return map_slices(
            self._spark,
            lambda id_lists: codec.value.decode(id_lists),
            "string",
            non_null_ids,
        )

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Return token ``ids`` and their ``decoded`` text in one pass, to avoid sending the ids back to Python."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            self._spark,
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            text,
        )


def encode_documents(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Tokenize each document and return its ``token_ids``, ``n_tokens`` and ``decoded`` text.

    A null or empty text has no tokens. Rows are encoded independently, so ``doc_id`` may be null or duplicated.
    """
    encoded_df = docs.select(
        "doc_id",
        Tokenizer(docs.sparkSession, tokenizer_path).round_trip().alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        "coded.decoded",
    )
