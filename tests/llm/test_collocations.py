"""Test the FM-index, cross-shard count aggregation and collocation ranking against brute-force references."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairfunnel.llm.collocations import mine_collocations, rank_collocations
from fairfunnel.llm.fm_index import SEPARATOR, BidirectionalIndex
from fairfunnel.llm.phrase_counts import count_phrases
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import ascii_lower, make_sourced_documents, word_ngrams
from tests.tables import collect_sorted_tuples

RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
)


def reference_counts(rows, max_length):
    counts = Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ()] += len(words)
            counts.update(
                (lang, ngram)
                for width in range(1, max_length + 1)
                for ngram in word_ngrams(words, width)
            )
    return counts


def reference_ranking(rows, max_length, min_count, top_k):
    counts = reference_counts(rows, max_length)
    candidates = [
        (lang, ngram, n)
        for (lang, ngram), n in counts.items()
        if len(ngram) > 1 and n >= min_count
    ]
    subsumed = {
        (lang, subphrase)
        for lang, ngram, n in candidates
        for width in range(2, len(ngram))
        for subphrase in word_ngrams(ngram, width)
        if 100 * n >= 50 * counts[lang, subphrase]
    }
    by_language = {}
    for lang, ngram, n in candidates:
        split_counts = [
            (counts[lang, ngram[:split]], counts[lang, ngram[split:]])
            for split in range(1, len(ngram))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * n * n // (pair[0] * pair[1])
        )
        if (lang, ngram) not in subsumed:
            by_language.setdefault(lang, []).append(
                (" ".join(ngram), n, left, right, 10**6 * n * n // (left * right))
            )
    return sorted(
        (lang, rank, *entry[:4], counts[lang, ()], entry[4])
        for lang, phrases in by_language.items()
        for rank, entry in enumerate(
            sorted(phrases, key=lambda row: (-row[4], -row[1], row[0].encode()))[
                :top_k
            ],
            1,
        )
    )


def make_edge_case_corpus():
    rng = Random(12)
    vocab = [
        "New York",
        "new york city",
        "a",
        "a a a",
        "É",
        "é",
        "b\tc",
        "😀",
        "￿",
        "x\x00y",
        "no\xa0break",
        "-",
    ]
    separators = [" "] * 8 + ["  ", ". ", ",", "\n", "\r", "\v", "?"]
    languages = ["en", "en", "de", None, "und", "", "two words\n"]

    def make_text(n_words):
        return "".join(
            rng.choice(vocab) + rng.choice(separators) for _ in range(n_words)
        )

    rows = [
        (doc_id, make_text(rng.randrange(120)), rng.choice(languages), "web")
        for doc_id in range(150)
    ]
    edge_cases = [
        (None, None, None, None),
        (900, "", "en", None),
        (901, " .,\n", "mute", None),
        (902, make_text(30_000), "fr", ""),
    ]
    return [*rows, *rows[:20], *edge_cases]


@given(
    st.lists(st.integers(0, 4), max_size=60),
    st.lists(st.booleans(), min_size=1, max_size=5),
)
def test_bidirectional_extension_finds_all_ngrams_and_counts(symbols, directions):
    index = BidirectionalIndex(
        np.array([*symbols, SEPARATOR], np.int32), len(directions)
    )
    ngrams = index.empty_gram()
    for width, is_left in enumerate(directions, start=1):
        ngrams = index.extend_left(ngrams) if is_left else index.extend_right(ngrams)
        expected = Counter(
            ngram for ngram in word_ngrams(symbols, width) if SEPARATOR not in ngram
        )
        assert sorted(
            zip(map(tuple, ngrams.symbols.tolist()), ngrams.counts, strict=True)
        ) == sorted(expected.items())


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 3000, "max_fan_out": 4}],
    ids=["one level", "several levels"],
)
def test_phrase_counts_are_independent_of_sharding(spark, sizes):
    rows = make_edge_case_corpus()
    counts = count_phrases(
        make_sourced_documents(spark, rows).repartition(5),
        longest=4,
        min_count=2,
        **sizes,
    )
    expected = [
        (lang, " ".join(ngram), n)
        for (lang, ngram), n in reference_counts(rows, 4).items()
        if n >= 2
    ]
    assert collect_sorted_tuples(counts) == sorted(expected)


@pytest.mark.parametrize(("longest", "min_count", "top"), [(3, 10, 2000), (4, 3, 25)])
def test_collocations_match_reference_ranking(spark, longest, min_count, top):
    rows = make_edge_case_corpus()
    collocations = mine_collocations(
        make_sourced_documents(spark, rows), longest, min_count, top
    )
    assert collect_sorted_tuples(collocations, *RANKED_COLUMNS) == reference_ranking(
        rows, longest, min_count, top
    )


def test_finds_globally_frequent_phrase_that_is_rare_in_each_shard(spark):
    rows = [
        (doc_id, f"x{doc_id} hong kong y{doc_id}", "en", None) for doc_id in range(10)
    ]
    collocations = mine_collocations(
        make_sourced_documents(spark, rows).repartition(10)
    )
    assert collect_sorted_tuples(collocations, *RANKED_COLUMNS) == [
        ("en", 1, "hong kong", 10, 10, 10, 40, 1_000_000)
    ]


def test_counts_left_and_right_extensions(spark):
    text = "hot ice cream. my ice cream. ice cream van. ice cream. " * 10
    collocations = mine_collocations(
        make_sourced_documents(spark, [(1, text, "en", None)])
    ).filter("phrase = 'ice cream'")
    assert collect_sorted_tuples(
        collocations, "count", "n_left_extensions", "n_right_extensions"
    ) == [(40, 2, 1)]


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 10**14 + 3
    counts = [
        ("en", "", 10**15),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", n),
    ]
    ranked = rank_collocations(
        literal_frame(spark, counts, "lang string, phrase string, count long")
    )
    assert collect_sorted_tuples(ranked, "score") == [
        (10**6 * n * n // (left * right),)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None), (2, "", "en", "web")]],
    ids=["no rows", "no words"],
)
def test_empty_input_returns_no_collocations(spark, rows):
    assert mine_collocations(make_sourced_documents(spark, rows)).isEmpty()
