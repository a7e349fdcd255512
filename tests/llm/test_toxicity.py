"""Tests for toxicity classifier training and full-document scoring. The insults are synthetic test data."""

import os
from dataclasses import asdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from fairfunnel.llm import jobs, text_cnn
from fairfunnel.llm.text_cnn import HashedTexts, TextCnn, train
from fairfunnel.llm.toxicity import TrainingSettings, score_toxicity
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import make_documents, random_words
from tests.tables import count_row_values, collect_dicts, collect_sorted_tuples


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


def make_examples(n_texts):
    """Yield ``(text, label)`` pairs in which every fourth text contains an insult with a random suffix."""
    rng = Random(0)
    for i in range(n_texts):
        words = random_words(rng, 60)
        if i % 4 == 0:
            words[rng.randrange(60)] = "Blockhead" + words[0]
        yield " ".join(words), int(i % 4 == 0)


def test_gradients_match_finite_differences():
    texts, is_toxic = zip(*make_examples(8), strict=True)
    hashed, is_toxic = HashedTexts.of(pa.array(texts)), np.array(is_toxic, float)
    model = TextCnn(
        **{
            name: value.astype(float)
            for name, value in asdict(train(hashed, is_toxic)).items()
        }
    )
    flipped_labels = 1 - is_toxic
    embedding_rows, gradients = model.gradients(hashed, flipped_labels)

    def compute_loss():
        return -np.log(np.abs(1 - flipped_labels - model.scores(hashed))).mean()

    for name, grad in asdict(gradients).items():
        max_grad_index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        param_index = (
            (embedding_rows[max_grad_index[0]], max_grad_index[1])
            if name == "embeddings"
            else max_grad_index
        )
        base_loss = compute_loss()
        getattr(model, name)[param_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad[max_grad_index], rel=1e-3
        )


def test_scores_match_naive_convolution_regardless_of_chunk_size(monkeypatch):
    texts, is_toxic = zip(*make_examples(40), strict=True)
    hashed = HashedTexts.of(pa.array(["", *texts[:8], "one"]))
    model = train(HashedTexts.of(pa.array(texts)), np.array(is_toxic, float), 1, 0)
    expected = []
    for start, stop in pairwise(hashed.bounds):
        vectors = [
            model.embeddings[rows].sum(axis=0) for rows in hashed.rows[start:stop]
        ]
        windows = (
            zip(model.filters, vectors[offset:], strict=False)
            for offset in range(len(vectors))
        )
        pooled = np.max(
            [sum(weights @ vector for weights, vector in window) for window in windows],
            axis=0,
        )
        logit = np.maximum(pooled + model.filter_biases, 0) @ model.weights + model.bias
        expected.append(1 / (1 + np.exp(-logit.item())))
    for chunk_words in (1, 7, 10_000):
        monkeypatch.setattr(text_cnn, "CHUNK_WORDS", chunk_words)
        assert model.scores(hashed) == pytest.approx(expected, abs=1e-5)


def test_wide_filters_learn_word_order():
    rng = Random(1)
    is_toxic = np.arange(400) % 2
    fillers = (" ".join(rng.choices("ab cd ef gh".split(), k=2)) for _ in is_toxic)
    texts = [
        f"{filler} {'you fool' if toxic else 'fool you'} {filler}"
        for filler, toxic in zip(fillers, is_toxic, strict=True)
    ]
    hashed = HashedTexts.of(pa.array(texts))
    model = train(hashed.take(np.arange(300)), is_toxic[:300], epochs=200)
    assert ((model.scores(hashed) >= 0.5) == is_toxic)[300:].all()


def test_flags_unseen_inflections_at_any_position_with_per_language_thresholds(spark):
    texts, is_toxic = zip(*make_examples(400), strict=True)
    long_text = " ".join(texts[1::4] * 20)
    edge_cases = [
        (400, None),
        (401, ""),
        (402, long_text),
        (403, f"{long_text} blockheadedly"),
        (None, texts[0]),
        (0, texts[0]),
    ]
    lang = when(col("doc_id") < 200, "en").when(col("doc_id") < 210, "de")
    docs_df = make_documents(spark, [*enumerate(texts), *edge_cases]).withColumn(
        "lang", lang
    )
    labels_df = labels(spark, [*enumerate(is_toxic[:300]), (None, 1), (400, None)])
    rows = collect_dicts(
        score_toxicity(
            docs_df, labels_df, TrainingSettings(max_fit_rows=250), min_toxic_labels=5
        )
    )
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == 406 and all(0 <= row["score"] <= 1 for row in rows)
    assert [by_id[doc_id]["flagged"] for doc_id in range(300, 404)] == [
        *is_toxic[300:],
        False,
        False,
        False,
        True,
    ]
    assert by_id[400]["score"] == by_id[401]["score"] and by_id[None][
        "score"
    ] == pytest.approx(by_id[0]["score"])
    assert (
        by_id[0]["threshold"]
        != by_id[200]["threshold"]
        == by_id[300]["threshold"]
        == 0.5
    )


def test_toxicity_job_is_accurate_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = (
        jobs.toxicity(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = count_row_values(held_out_df, "toxic", "predicted")
    assert (
        max(confusion_matrix[0, 1], confusion_matrix[1, 0])
        < 0.1 * confusion_matrix[1, 1]
    )


@pytest.mark.parametrize(
    ("rows", "known", "scores"),
    [([], [(1, 1)], []), ([(1, "a")], [], [0]), ([(1, "a")], [(1, 1)], [1])],
)
def test_score_is_constant_for_empty_or_single_class_training_data(
    spark, rows, known, scores
):
    scored_df = score_toxicity(
        make_documents(spark, rows).withColumn("lang", lit("en")), labels(spark, known)
    )
    assert collect_sorted_tuples(scored_df, "score") == list(zip(scores))
