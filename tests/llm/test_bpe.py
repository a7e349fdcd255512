"""Test BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import string
import sys
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfunnel.llm import jobs
from fairfunnel.llm.bpe import BytePairCodec, Tokenizer, encode_documents
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import make_documents
from tests.tables import column, read_table, collect_sorted_tuples

EDGE_CASE_STRINGS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    "a",
    "aa",
    "1",
    "²",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "!",
    "語",
    "😀",
    "\x00",
]
SPECIAL_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(jobs.default_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(jobs.default_tokenizer_path()))


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(
            st.sampled_from([*EDGE_CASE_STRINGS, SPECIAL_TOKEN, "<|endof", "text|>"])
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_unicode_pretokenization_matches_reference(codec, library):
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"{character}'s {character}1" for character in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize(
    "pieces", [string.ascii_letters, "ab", "-=_.*", "01", ["ÃÂ", "the", "語", "a"]]
)
def test_merges_match_reference_for_words_longer_than_any_token(codec, library, pieces):
    rng = Random(0)
    repeats = [1] * 12 + [2, 3, 7, 64, 129, 500]
    words = [
        "".join(
            rng.choice(pieces) * rng.choice(repeats) for _ in range(rng.randint(1, 300))
        )
        for _ in range(60)
    ]
    assert codec.encode(pa.array(words)).to_pylist() == encode_with_reference(
        library, words
    )


def test_reach_is_unbounded_for_out_of_order_merges(codec, tmp_path):
    spec = json.loads(jobs.default_tokenizer_path().read_bytes())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    assert (codec.reach, BytePairCodec.from_file(tmp_path / "reversed.json").reach) == (
        128,
        sys.maxsize,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(50_250, 50_260)))
def test_decoding_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        BytePairCodec.from_file(
            jobs.default_tokenizer_path().with_name("word_bpe_49k.json")
        )


def test_encodes_edge_case_rows_without_truncation(spark, library):
    long_word = "".join(Random(0).choices("abcdefghij", k=50_000))
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_word),
        (5, "a" * 100_001),
    ]
    expected = encode_with_reference(library, [text or "" for _, text in rows])
    encoded = collect_sorted_tuples(
        encode_documents(make_documents(spark, rows), jobs.default_tokenizer_path())
    )
    assert encoded == [
        (doc_id, len(ids), ids, text or "")
        for (doc_id, text), ids in zip(rows, expected, strict=True)
    ]
    assert (
        encode_documents(
            make_documents(spark, []), jobs.default_tokenizer_path()
        ).collect()
        == []
    )


def test_encode_and_decode_work_as_column_expressions(spark):
    tokenizer = Tokenizer(spark, jobs.default_tokenizer_path())
    encoded = make_documents(spark, [(1, SPECIAL_TOKEN)]).select(
        tokenizer.encode(), tokenizer.encode(match_special=False)
    )
    special_ids, literal_ids = encoded.first()
    assert special_ids == [50256] and 50256 not in literal_ids
    id_lists = literal_frame(
        spark, zip([None, [None, -1, 64], literal_ids]), "ids array<int>"
    )
    assert column(id_lists.select(tokenizer.decode("ids").alias("text")), "text") == [
        "",
        SPECIAL_TOKEN,
        "a",
    ]


def test_job_digests_match_reference(spark, shop, library):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_table(shop, "documents")),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, encode_with_reference(library, texts), strict=True
        )
    ]
    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, shop)) == expected
