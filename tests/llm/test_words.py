"""Tests that batch tokenization matches a regular expression applied to each text."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fairfunnel.llm import execution
from fairfunnel.llm.words import NON_ALPHANUMERIC, split_words
from tests.llm.corpus import ascii_lower


@given(st.lists(st.text("aB1É 語,\n\x00", max_size=12), max_size=6))
def test_words_and_offsets_match_regex(texts):
    words = split_words(
        pa.array(["skipped", *texts]).slice(1), NON_ALPHANUMERIC, lower=True
    )
    actual = list(
        zip(
            words.vocabulary.take(words.ids).to_pylist(),
            words.starts.tolist(),
            strict=True,
        )
    )
    for text, start, stop in zip(
        texts, words.bounds[:-1], words.bounds[1:], strict=True
    ):
        matches = re.finditer(rb"[a-z0-9\x80-\xff]+", ascii_lower(text).encode())
        assert actual[start:stop] == [(match[0], match.start()) for match in matches]


def test_iter_slices_splits_entire_batch_by_byte_size(monkeypatch):
    monkeypatch.setattr(execution, "SLICE_BYTES", 10)
    texts = pa.array(["", "1234", "1234", "x" * 50, "12", "12345678"])
    assert list(execution.iter_slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(execution.iter_slices(texts[:0])) == []


def test_adaptive_join_falls_back_to_shuffle_above_broadcast_limit(
    strained, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_KEYS", 1)
    joined_df = execution.adaptive_join(
        strained.range(3), strained.range(2).selectExpr("id", "-id AS minus"), ["id"]
    )
    assert sorted(map(tuple, joined_df.collect())) == [(0, 0), (1, -1), (2, None)]
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
