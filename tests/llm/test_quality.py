"""Tests that text statistics are exact and the isolation forest rejects low-quality text that passes the rules."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairfunnel.llm import quality
from fairfunnel.llm.calibration import (
    find_best_thresholds,
    binary_labels,
    fitting_sample,
)
from fairfunnel.llm.isolation_forest import IsolationForest, expected_depth
from fairfunnel.llm.jobs import read_table
from fairfunnel.llm.quality import drop_low_quality, score_quality
from fairfunnel.llm.text_statistics import count_statistics
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import (
    assert_same_columns,
    make_documents,
    random_words,
    word_ngrams,
    split_words,
)
from tests.tables import count_row_values, collect_sorted_tuples


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated = {
        i + offset
        for i, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a ", "A\n", "\n", " ", "#😀", "\r", "\xa0"])
        ).map("".join),
        min_size=1,
    )
)
def test_statistics_match_brute_force(texts):
    for text, stats in zip(
        texts, count_statistics(pa.array(texts)).to_pylist(), strict=True
    ):
        assert brute_force(text).items() <= stats.items()


def test_forest_scores_outliers_highest_and_is_neutral_on_constant_data():
    points = np.random.default_rng(0).normal(size=(500, 3))
    center_score, typical_score, outlier_score = IsolationForest.fit(
        points
    ).anomaly_scores(np.array([[0] * 3, [1] * 3, [4.0] * 3]))
    assert center_score < typical_score < 0.55 < 0.65 < outlier_score
    assert IsolationForest.fit(np.ones((9, 3))).anomaly_scores(points) == pytest.approx(
        0.5
    )


def test_anomaly_scores_match_reference_tree_traversal():
    rng = np.random.default_rng(7)
    train_points = rng.integers(0, 9, (40, 3)).astype(float)
    test_points = rng.normal(4, 5, (30, 3))
    forest = IsolationForest.fit(train_points, n_trees=12, points_per_tree=40)

    def get_path_length(point, features, thresholds):
        node, node_points = 1, train_points
        while node < len(thresholds) and thresholds[node] < np.inf:
            goes_right = point[features[node]] > thresholds[node]
            node, node_points = (
                2 * node + int(goes_right),
                node_points[
                    (node_points[:, features[node]] > thresholds[node]) == goes_right
                ],
            )
        return node.bit_length() - 1 + expected_depth(len(node_points))

    trees = list(zip(forest.features, forest.cuts, strict=True))
    expected = [
        2
        ** (
            -np.mean([get_path_length(point, *tree) for tree in trees])
            / expected_depth(40)
        )
        for point in test_points
    ]
    assert forest.anomaly_scores(test_points) == pytest.approx(expected)


def test_threshold_minimizes_errors_on_labels_outside_training_sample(
    spark, shop, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        quality,
        "fitting_sample",
        lambda *args: samples.append(fitting_sample(*args)) or samples[0],
    )
    labels_df = read_table(spark, shop, "labels")
    scored_df = (
        score_quality(read_table(spark, shop, "documents"), labels_df)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    train_ids = {row.doc_id for row in samples[0]}
    holdout = [
        row[1:]
        for row in collect_sorted_tuples(
            scored_df, "doc_id", "anomaly_score", "quality", "kept"
        )
        if row[0] not in train_ids
    ]
    min_errors = min(
        sum((score < threshold / 1000) != label for score, label, _ in holdout)
        for threshold in range(1002)
    )
    assert sum(kept != label for _, label, kept in holdout) == min_errors and any(
        label for _, label, _ in holdout
    )


def test_thresholds_fall_in_score_gap_with_fewest_errors(spark):
    rows = [
        ("a", 0.1, False),
        ("a", 0.299, False),
        ("a", 0.7, True),
        ("a", 0.71, True),
        ("a", 0.8, False),
        ("a", 1.0, True),
    ]
    rows += [("b", 0.9, False), ("b", 0.2, True), ("c", 0.5, False)]
    scored_df = literal_frame(spark, rows, "group string, score double, label boolean")
    assert collect_sorted_tuples(find_best_thresholds(scored_df, ["group"])) == [
        ("a", 0.5)
    ]


def test_null_and_conflicting_labels_are_ignored(spark):
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (None, 1), (4, 7)]
    )
    assert collect_sorted_tuples(binary_labels(labels_df, "quality")) == [
        (1, True),
        (2, False),
    ]


def test_holdout_error_rates_are_within_tolerance(spark, shop):
    labels_df = read_table(spark, shop, "labels")
    scored_df = score_quality(
        read_table(spark, shop, "documents"), labels_df.filter("doc_id % 2 = 0")
    )
    confusion = count_row_values(
        scored_df.filter("NOT base_failed").join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.25 * confusion[0, False]
    )


def test_drops_low_quality_rows_by_text_despite_null_or_duplicate_ids(strained):
    rng = Random(0)
    good_texts = [
        " ".join(random_words(rng, rng.randint(80, 200))).capitalize()
        + "." * rng.randint(1, 3)
        for _ in range(150)
    ]
    bad_texts = ["!! ".join(random_words(rng, 100)).upper() for _ in range(10)]
    rows = list(enumerate(good_texts + bad_texts))
    labels_df = labels(
        strained, [(doc_id, int(text in good_texts)) for doc_id, text in rows[::2]]
    )
    good_edge_cases = [rows[0], (None, good_texts[2])]
    bad_edge_cases = [
        (0, bad_texts[0]),
        (None, bad_texts[1]),
        (200, None),
        (201, ""),
        (202, "spam and eggs " * 50_000),
    ]
    docs_df = make_documents(strained, rows + good_edge_cases + bad_edge_cases)
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert count_row_values(filtered_df, "doc_id", "text") == Counter(
        rows[:150] + good_edge_cases
    )
    assert_same_columns(filtered_df, docs_df)


def test_falls_back_to_base_rule_without_labels(spark):
    docs_df = make_documents(
        spark, [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i")]
    )
    scored_df = score_quality(docs_df, labels(spark, []))
    assert collect_sorted_tuples(
        scored_df, "doc_id", "base_failed", "anomaly_score", "kept"
    ) == [(1, False, None, True), (2, True, None, False)]
    assert (
        score_quality(make_documents(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )
