"""Test n-gram backoff scores against an in-memory reference model."""

import math
from collections import Counter
from random import Random

import pytest

from fairfunnel.llm import gram_counts, jobs
from fairfunnel.llm.backoff import score_documents
from fairfunnel.llm.statements import BACKOFF_SCORES_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpus import ascii_lower, make_documents, word_ngrams, split_words
from tests.tables import collect_sorted_tuples


def count(texts, order):
    counts = Counter()
    for words in (split_words(ascii_lower(text)) for text in texts):
        counts[()] += len(words)
        counts.update(
            ngram for n in range(1, order + 1) for ngram in word_ngrams(words, n)
        )
    return counts


def log10_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = split_words(ascii_lower(text))
    return sum(
        math.log10(score(tuple(words[max(0, i + 1 - order) : i + 1])))
        for i in range(len(words))
    )


def make_edge_case_rows():
    rng = Random(0)
    lengths = [*(rng.randint(1, 40) for _ in range(60)), 20_000]
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(length))
        for length in lengths
    ]
    rows = list(enumerate([*texts, None, "", "\t", "w1 w1 w1 w1", "alone alone alone"]))
    return [*rows, rows[0], (None, "w1 w2")]


def test_scores_match_hand_computed_values(spark):
    scores = score_documents(
        make_documents(spark, [(1, "a b c"), (2, "A b d"), (3, None)])
    )
    log_score = math.log10(1 / 3) + math.log10(1 / 1) + math.log10(0.4**3 / 3)
    expected = (
        3,
        1,
        1,
        pytest.approx(log_score),
        pytest.approx(10 ** (-log_score / 3)),
    )
    assert collect_sorted_tuples(scores) == [
        (1, *expected),
        (2, *expected),
        (3, 0, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 4), (4, 1_000)])
def test_scores_use_leave_one_out_counts(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(gram_counts, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(gram_counts, "GRAMS_PER_PARTITION", 1_000)
    rows = make_edge_case_rows()
    counts = count((text for _, text in rows), order)
    expected = {
        doc_id: log10_score(text, counts - count([text], order), order)
        for doc_id, text in rows
    }
    scores = collect_sorted_tuples(
        score_documents(make_documents(spark, rows), order=order),
        "doc_id",
        "log10_score",
    )
    assert len(scores) == len(rows) and dict(scores) == pytest.approx(expected)


@pytest.mark.parametrize("n_counted_rows", [0, 30])
def test_scores_documents_with_separate_training_corpus(spark, n_counted_rows):
    rows = make_edge_case_rows()
    train_rows = rows[:n_counted_rows]
    counts = count((text for _, text in train_rows), 3)
    scores = collect_sorted_tuples(
        score_documents(make_documents(spark, rows), make_documents(spark, train_rows)),
        "doc_id",
        "log10_score",
    )
    assert dict(scores) == pytest.approx(
        {doc_id: log10_score(text, counts, 3) for doc_id, text in rows}
    )


def test_job_matches_reference_sql(spark, shop):
    assert_matches_sql(jobs.backoff_scores(spark, shop), BACKOFF_SCORES_SQL, shop)


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents(spark, [])).collect() == []
