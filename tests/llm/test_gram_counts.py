"""Tests that a merge tree of any height joins exact counts back to each block without fragmenting its runs."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fairfunnel.llm import gram_counts
from fairfunnel.llm.gram_counts import (
    GRAMS_PER_PARTITION,
    MAX_FAN_OUT,
    MergeTree,
    join_counts,
    store_corpus,
)
from fairfunnel.sources.scratch import scratch_folder
from tests.llm.corpus import make_documents
from tests.tables import collect_sorted_tuples

N_BLOCKS = 24


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    return [
        " ".join(["the"] * 300 + [f"w{rng.randrange(4_000)}" for _ in range(400)])
        for _ in range(N_BLOCKS)
    ]


@pytest.fixture(scope="module")
def corpus(spark, texts):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    with scratch_folder(session) as scratch_dir:
        yield store_corpus(
            make_documents(session, [*enumerate([*texts, None])]), scratch_dir
        )


@pytest.mark.parametrize(("fan_out", "n_levels"), [(5, 2), (2, 3)])
def test_join_counts_returns_global_count_for_each_word(
    spark, monkeypatch, texts, corpus, fan_out, n_levels
):
    monkeypatch.setattr(gram_counts, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(gram_counts, "GRAMS_PER_PARTITION", 1_000)
    assert MergeTree.for_corpus(corpus.n_words, 1).n_levels == n_levels

    def lookup_counts(block, counts):
        word_counts = counts[np.unique(block.words, return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "counts": pa.array([word_counts], pa.list_(pa.int64())),
            }
        )

    with scratch_folder(spark) as scratch_dir:
        schema = "doc_id long, counts array<long>"
        options = {"grams_per_word": 1, "folder": scratch_dir}
        actual = dict(
            join_counts(
                corpus,
                corpus,
                lambda block: block.words,
                lookup_counts,
                schema,
                **options,
            ).collect()
        )
    totals = dict(
        zip(*np.unique(" ".join(texts).split(), return_counts=True), strict=True)
    )
    assert actual == {
        doc_id: [totals[word] for word in text.split()]
        for doc_id, text in enumerate([*texts, ""])
    }


def test_runs_per_block_and_per_partition_are_bounded(corpus):
    partition_runs_df, block_runs_df = MergeTree(1, 2, 6).explode(
        corpus.blocks, lambda block: block.words, 0
    )
    assert block_runs_df.count() == N_BLOCKS * 6
    runs_per_partition = dict(
        collect_sorted_tuples(partition_runs_df.groupBy("part").count())
    )
    assert (
        sorted(runs_per_partition) == [*range(36)]
        and max(runs_per_partition.values()) <= 6
    )


@pytest.mark.parametrize("n_words", [0, 1, 10**8, 10**10, 10**11, 3 * 10**13, 10**15])
def test_fan_out_and_partition_size_are_bounded_at_any_corpus_size(n_words):
    tree = MergeTree.for_corpus(n_words, 3)
    assert 1 <= tree.fan_out <= MAX_FAN_OUT
    assert (
        tree.n_sweeps * tree.fan_out**tree.n_levels * GRAMS_PER_PARTITION >= 3 * n_words
    )
