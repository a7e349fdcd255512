"""Tests that line deduplication keeps each common line in one document, regardless of batching."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import length

from fairfunnel.llm import jobs
from fairfunnel.llm.line_dedup import (
    LineIndex,
    LineRule,
    dedup_lines,
    drop_common_lines,
)
from fairfunnel.llm.statements import KEPT_LINES_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    ascii_lower,
    assert_same_columns,
    make_documents,
    random_words,
)
from tests.tables import column, collect_sorted_tuples

COMMON = "twenty code points é"
SHORT = "nineteen points: éé"
RARE = "a line that only two documents have"


def test_dedup_lines_matches_hand_computed_results(strained):
    long_text = "\n".join(f"{COMMON}\nline {i}" for i in range(20_000))
    rows = [
        (1, f" TWENTY code points é\r\n{SHORT}\n{RARE}\n{COMMON}"),
        *[(2, f"{RARE}\n{COMMON}\n{SHORT}\n")] * 2,
        (2, f"{COMMON}\nanother text under the same id"),
        (3, COMMON),
        (4, long_text),
        (5, f"{COMMON}\n{SHORT}\n{COMMON}"),
        (6, "twenty code points É"),
        (7, None),
        (8, ""),
        (None, f"{COMMON}\n{RARE}"),
    ]
    assert collect_sorted_tuples(dedup_lines(make_documents(strained, rows))) == [
        (None, 2, 0, f"{COMMON}\n{RARE}"),
        (1, 4, 2, f"{SHORT}\n{RARE}"),
        (2, 2, 1, "another text under the same id"),
        *[(2, 4, 1, f"{RARE}\n{SHORT}\n")] * 2,
        (3, 1, 1, ""),
        (4, 40_000, 20_000, "\n".join(f"line {i}" for i in range(20_000))),
        (5, 3, 0, f"{COMMON}\n{SHORT}\n{COMMON}"),
        (6, 1, 0, "twenty code points É"),
        (7, 1, 0, ""),
        (8, 1, 0, ""),
    ]


def test_dedup_lines_matches_brute_force_on_random_documents(spark):
    rng, doc_ids_by_line = Random(3), defaultdict(set)
    line_pool = [" ".join(random_words(rng, rng.randint(2, 6))) for _ in range(150)]
    formatters = [str, str.upper, " {}\t".format, "É{}".format]
    texts = [
        [
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 8))
        ]
        for _ in range(120)
    ]

    def normalize(line):
        return ascii_lower(line).strip(" \t")

    for doc_id, line in (
        (doc_id, line) for doc_id, lines in enumerate(texts) for line in lines
    ):
        doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = [
        (
            i,
            "\n".join(
                line for line in lines if canonical_ids.get(normalize(line), i) == i
            ),
        )
        for i, lines in enumerate(texts)
    ]
    deduped_df = dedup_lines(make_documents(spark, enumerate(map("\n".join, texts))))
    assert (
        collect_sorted_tuples(deduped_df, "doc_id", "kept_text") == expected
        and canonical_ids
    )


def test_drop_common_lines_preserves_columns_and_updates_n_chars(spark):
    rows = [*((doc_id, f"{COMMON}\nrest") for doc_id in range(3)), (3, None)]
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    deduped_df = drop_common_lines(docs_df, n_batches=1)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (0, "rest", 4),
        (1, "rest", 4),
        (*rows[2], 25),
        (3, None, None),
    ]
    assert_same_columns(deduped_df, docs_df)


def test_index_compacts_by_level_and_resumes_after_reopening(spark, out):
    batches = [
        make_documents(spark, [(doc_id, COMMON)]) for doc_id in (4, 2, 2, 3, 1, 9)
    ]
    index = LineIndex(spark, out, n_buckets=2, fanout=2)
    for batch in batches[:3]:
        index.add(batch)
    assert [run.level for run in index.runs] == [
        1,
        0,
    ] and index.common_lines().isEmpty()
    existing_files = set(Path(out).rglob("*.parquet"))

    reopened = LineIndex(spark, out, n_buckets=2, fanout=2)
    reopened.add(batches[3])
    reopened.add(batches[4])
    assert [(run.level, run.rows.count()) for run in reopened.runs] == [(2, 1), (0, 0)]
    assert column(reopened.strip(batches[4]), "text") == [""] and column(
        reopened.common_lines(), "keeper"
    ) == [4]
    reopened.add(batches[5])
    assert column(LineIndex(spark, out, n_buckets=2).common_lines(), "keeper") == [9]
    assert existing_files <= set(
        Path(out).rglob("*.parquet")
    ) and not spark.catalog.listTables(pattern="line_run*")
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, out, n_buckets=2, rule=LineRule(min_docs=2))


def test_bucketed_runs_join_without_shuffle(spark, out):
    index = LineIndex(spark, out, n_buckets=8)
    for doc_id in (1, 2):
        index.add(make_documents(spark, [(doc_id, COMMON)]))
    older_df, newer_df = (run.rows for run in index.runs)
    plan = (
        newer_df.join(older_df.hint("merge"), "hash", "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_job_matches_reference_sql(spark, shop):
    assert_matches_sql(jobs.line_dedup(spark, shop), KEPT_LINES_SQL, shop)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
