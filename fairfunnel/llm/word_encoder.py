"""Encode texts with a ``tokenizers`` definition, caching token ids per word when that does not change the result."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fairfunnel.llm.arrays import from_binary, to_binary
from fairfunnel.llm.words import WHITESPACE, split_words

# With these normalizers and pre-tokenizers, whitespace, letter case and trailing punctuation never affect the
# surrounding tokens.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_TRAILING_PUNCTUATION = b".,;:!?"
_CACHED_WORDS, _CACHED_WORD_BYTES = 1 << 20, 64


def _is_wordwise(config: dict) -> bool:
    def is_within_word(token: dict) -> bool:
        content = token["content"].encode()
        is_plain = not (
            token["normalized"] or token["single_word"] or content.isalpha()
        )
        return is_plain and not set(content) & set(WHITESPACE + _TRAILING_PUNCTUATION)

    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(map(is_within_word, config["added_tokens"]))
    )


class CachingEncoder(dict):
    """A tokenizer without truncation, padding or added special tokens. The dict caches the token ids of words."""

    def __init__(self, definition: str, id_type: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(definition))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self._id_type
        ).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        if stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        elif not word.isalpha():
            ids = self._encode_whole(word.decode())
        elif word.islower():
            tokens = self._tokenizer.model.tokenize(word.decode())
            ids = np.array([token.id for token in tokens], self._id_type).tobytes()
        else:
            ids = self[word.lower()]
        if len(self) < _CACHED_WORDS and len(word) <= _CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text as the bytes of an ``id_type`` array. Texts must be non-null."""
        if not self._is_wordwise:
            return pa.array([*map(self._encode_whole, texts.to_pylist())], pa.binary())
        words = split_words(texts)
        encoded_vocab = pa.array(
            [*map(self.__getitem__, words.vocabulary.to_numpy(zero_copy_only=False))],
            pa.binary(),
        )
        ids, offsets = from_binary(encoded_vocab.take(words.ids))
        return to_binary(ids, offsets[words.bounds])


@lru_cache(maxsize=1)
def shared_encoder(definition: str, id_type: str) -> CachingEncoder:
    """Return one encoder per worker process, so that its tasks share the word cache."""
    return CachingEncoder(definition, id_type)


def get_max_token_id(definition: str) -> int:
    """Return the highest token id that the tokenizer can produce."""
    return max(Tokenizer.from_str(definition).get_vocab().values())
