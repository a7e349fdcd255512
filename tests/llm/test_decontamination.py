"""Tests that decontamination flags exactly the words covered by benchmark n-grams."""

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fairfunnel.llm import decontamination, jobs
from fairfunnel.llm.decontamination import (
    BenchmarkIndex,
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from fairfunnel.llm.words import TokenizedTexts
from fairfunnel.plans.frames import literal_frame
from tests.llm.corpus import (
    ascii_lower,
    assert_same_columns,
    make_documents,
    word_ngrams,
)
from tests.tables import read_table, collect_sorted_tuples


def make_benchmark(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


def brute_force(rows, items, width):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in word_ngrams(words, min(width, len(words))) if words else []:
            items_by_ngram[ngram].add(str(item_id))
    lengths = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (i, ngram)
            for n in lengths
            for i, ngram in enumerate(word_ngrams(words, n))
            if ngram in items_by_ngram
        ]
        n_matched = len(
            {i + offset for i, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {item_id for _, ngram in matches for item_id in items_by_ngram[ngram]}
            - {"None"}
        )
        yield doc_id, len(
            words
        ), n_matched, item_ids, 0 < n_matched and 20 * n_matched >= len(words)


@pytest.mark.parametrize("share_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_one_or_many_shards(
    spark, monkeypatch, share_bytes
):
    monkeypatch.setattr(decontamination, "MAX_SHARE_BYTES", share_bytes)
    rng = Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "c1", "é", "É", "d"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [
        *((item_id, random_text(rng.randint(2, 9))) for item_id in range(20)),
        (20, None),
        (21, "?!"),
        (None, "d d d"),
    ]
    rows = list(
        enumerate(
            [
                *(random_text(rng.randint(1, 60)) for _ in range(100)),
                random_text(50_000),
                None,
                "",
                "...",
            ]
        )
    )
    rows = [(None, "d D d"), rows[0], *rows]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items + items[:2]),
        ContaminationRule(window=4),
    )
    assert collect_sorted_tuples(result_df.drop("spans")) == list(
        brute_force(rows, items, 4)
    )


def test_benchmark_is_indexed_on_executors_in_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SHARE_BYTES", 100)
    # Executors re-import the module, so this patch only applies on the driver.
    monkeypatch.setattr(
        BenchmarkIndex, "__init__", lambda *_: pytest.fail("indexed outside a task")
    )
    benchmark_df = make_benchmark(
        spark, [(item_id, f"answer {item_id}") for item_id in range(10, 40)]
    )
    shards = [
        index.item_ids.to_pylist()
        for index in decontamination._iter_shard_indexes(benchmark_df, window=2)
    ]
    assert list(map(len, shards)) == [10] * 3 and set().union(*shards) == set(
        map(str, range(10, 40))
    )
    result_df = find_contamination(
        make_documents(spark, [(1, "answer 12 or answer 39"), (2, "answer 40")]),
        benchmark_df,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "item_ids") == [
        (1, ["12", "39"]),
        (2, []),
    ]


def test_job_matches_brute_force_on_sample_corpus(spark, shop):
    rows = sorted((row["doc_id"], row["text"]) for row in read_table(shop, "documents"))
    items = [tuple(row.values()) for row in read_table(shop, "benchmark")]
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force(rows, items, 13)
    ]
    assert collect_sorted_tuples(jobs.decontamination(spark, shop)) == expected and any(
        row[-1] for row in expected
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words.ids), np.uint64)
    )
    index = BenchmarkIndex(["1", "2", "3"], ["a b", "b c", "a b"], window=2)
    assert index.scan(pa.array(["b a", "c a b", "a c"])).field(
        "item_ids"
    ).to_pylist() == [[], ["1", "3"], []]


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = make_benchmark(spark, [(1, "Secret answer")])
    texts = [
        "é: secret, ANSWER! ü secret answer",
        "secret answer" + " x" * 38,
        "secret answer" + " x" * 39,
        "clean",
        None,
    ]
    docs_df = make_documents(spark, enumerate(texts))
    filtered_df, redacted_df = (
        decontaminate(docs_df, benchmark_df, mode) for mode in ("documents", "spans")
    )
    assert (
        collect_sorted_tuples(filtered_df, "doc_id", "text")
        == list(enumerate(texts))[2:]
    )
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(["é: ! ü ", " x" * 38, " x" * 39, "clean", None])
    )
    assert_same_columns(filtered_df, docs_df)
    assert_same_columns(redacted_df, docs_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(make_documents(spark, [(1, "a")]), make_benchmark(spark, []))
    ) == [(1, 1, 0, [], [], False)]
