"""Test the corpus pipeline, where each stage processes the output of the previous one."""

import hashlib
from random import Random

import pytest

import corpus_pipeline
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import assert_same_columns, make_documents, random_words
from tests.tables import column, collect_sorted_tuples


def write_input_tables(spark, data_dir, rows, benchmark):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    literal_frame(
        spark, enumerate(benchmark), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    literal_frame(spark, [], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_pipeline_applies_every_stage(spark, out):
    rng = Random(0)
    clean, original, question, footer, *bodies = (
        " ".join(random_words(rng, n)) for n in (30_000, 200, 20, 10, 50, 50, 50)
    )
    rows = [
        (0, footer),
        *[(1, clean)] * 2,
        (2, "too short"),
        (3, None),
        (4, original),
        (5, f"{original} and a little more"),
        (6, f"Someone asked: {question}"),
        *((7 + i, f"{body}\n{footer}") for i, body in enumerate(bodies)),
        (10, f"{footer}\n" * 5),
        (None, bodies[0]),
    ]
    write_input_tables(spark, out, rows, [question])
    expected = [
        (None, bodies[0]),
        (1, clean),
        (4, original),
        (7, bodies[0]),
        (8, bodies[1]),
        (9, f"{bodies[2]}\n{footer}"),
    ]
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run_pipeline(spark, out), "doc_id", "decoded_sha256"
        )
        == digests
    )


def test_keeps_one_near_duplicate_intact_when_line_dedup_strips_the_others(spark, out):
    rng = Random(1)
    lines = [" ".join(random_words(rng, 40)) for _ in range(10)]
    near_duplicates = [
        "\n".join([*lines[:n], f"{lines[n]} edited", *lines[n + 1 :]]) for n in range(6)
    ]
    write_input_tables(spark, out, enumerate(near_duplicates), [])
    result = collect_sorted_tuples(
        corpus_pipeline.run_pipeline(spark, out), "doc_id", "decoded_sha256"
    )
    assert result == [(5, hashlib.sha256(near_duplicates[5].encode()).hexdigest())]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1]),
        ("line_dedup", [None, 1, 1]),
        ("jaccard_join", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("bpe_encoding", [None, 1, 1, 2, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, out, name, kept):
    long_text, short_text = (" ".join(random_words(Random(n), n)) for n in (30_000, 20))
    rows = [(1, long_text), (1, long_text), (2, None), (3, ""), (None, short_text)]
    write_input_tables(spark, out, rows, [])
    result = dict(corpus_pipeline.STAGES)[name](spark, make_documents(spark, rows), out)
    assert column(result, "doc_id") == kept
    if name != "bpe_encoding":
        assert_same_columns(result, make_documents(spark, rows))


def test_empty_input_returns_no_documents(spark, out):
    write_input_tables(spark, out, [], [])
    assert corpus_pipeline.run_pipeline(spark, out).collect() == []
