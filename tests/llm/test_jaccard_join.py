"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from fairfunnel.llm import jaccard_join, jobs
from fairfunnel.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    ascii_lower,
    assert_same_columns,
    make_documents,
    random_words,
    word_ngrams,
    split_words,
)
from tests.tables import count_row_values, read_table, collect_sorted_tuples


def brute_force(rows, width, similarity):
    """Return each row's ID, shingle count, connected component and degree by comparing all pairs."""
    texts = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        set(map(hash, word_ngrams(words, min(width, len(words))))) if words else set()
        for words in texts
    ]
    n_links = [0] * len(rows)
    components = {i: {i} for i in range(len(rows))}
    threshold = Fraction(str(similarity))
    for left, right in combinations(
        [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]],
        2,
    ):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links[left] += 1
            n_links[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    component_ids = [
        min(rows[member][0] for member in components[i]) for i in range(len(rows))
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[i]),
            "component_id": component_ids[i],
            "n_links": n_links[i],
        }
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near-duplicates around the threshold, transitive chains, shared passages and edge cases."""
    rng, texts = Random(1), []

    def apply_edits(words, n_edits, replacements):
        words = list(words)
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 2)] = rng.sample(
                replacements, rng.randint(0, 1)
            )
        return words

    passage = random_words(rng, 60)
    for length in (12, 40, 90, 200):
        original = random_words(rng, length) + passage * (length > 50)
        texts += [
            apply_edits(original, rng.randint(0, 1 + length // 30), ["x", "y", "z"])
            for _ in range(50)
        ]
    chain_words = random_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [passage + random_words(rng, rng.randint(0, 15)) for _ in range(40)]
    long_doc = random_words(rng, 60_000)
    texts += [long_doc, apply_edits(long_doc, 200, ["x"])]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "ONE  two",
        "one\ttwo",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    rows = list(zip(rng.sample(range(-100, 1_000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (rows[2][0], "another text under the same id"),
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "count_links"),
    [(4, 0.85, True), (5, 0.8, False), (2, 0.5, True)],
)
def test_links_and_components_match_brute_force(
    strained, monkeypatch, width, similarity, count_links
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", 2)
    monkeypatch.setattr(jaccard_join, "SCOUTED_TILES", 1)
    rows = make_near_duplicate_corpus()
    components_df = similarity_classes(
        make_documents(strained, rows), width, similarity, count_links
    )
    assert count_row_values(components_df) == count_row_values(
        brute_force(rows, width, similarity), *components_df.columns
    )


def test_job_matches_brute_force_on_sample_corpus(spark, shop):
    rows = [(row["doc_id"], row["text"]) for row in read_table(shop, "documents")]
    components_df = jobs.jaccard_join(spark, shop)
    assert count_row_values(components_df) == count_row_values(
        brute_force(rows, 4, 0.85), "doc_id", "n_shingles", "component_id"
    )


def test_comparisons_scale_roughly_linearly_with_near_duplicate_count(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 24)
    rng = Random(2)
    original_verify = jaccard_join._verified
    n_tile_pairs = []

    def count_and_verify(pairs, threshold):
        n_tile_pairs[-1] += pairs.count()
        return original_verify(pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    template = random_words(rng, 50)
    for n_copies in (400, 1_600):
        edits = [rng.sample(range(1, 49, 2), 2) for _ in range(n_copies)]
        copies = (
            [f"{n}" * (i in positions) + word for i, word in enumerate(template)]
            for n, positions in enumerate(edits)
        )
        rows = list(enumerate(map(" ".join, copies)))
        n_tile_pairs.append(0)
        components_df = similarity_classes(
            make_documents(spark, rows), 2, 0.75, count_links=False
        )
        assert count_row_values(components_df) == count_row_values(
            brute_force(rows, 2, 0.75), *components_df.columns
        )
    assert n_tile_pairs[1] < 6 * n_tile_pairs[0]


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    letters = "a b c d e f g h i j".split()
    texts = {5: letters, 3: letters[:8], 7: letters[3:], 8: [], 9: []}
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    docs_df = make_documents(
        spark, [*rows, rows[1], (None, "a b c d e f g h"), (10, None)]
    )
    deduped_df = drop_near_duplicates(docs_df, width=1, similarity=0.8)
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]
    assert_same_columns(deduped_df, docs_df)


def test_empty_input_returns_no_components(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []
