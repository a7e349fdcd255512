"""Tests that shards are balanced in size, keep duplicate groups together and have contiguous slot numbers."""

import zlib
from collections import Counter, defaultdict
from random import Random

from fairfunnel.llm import jobs, sharding
from fairfunnel.llm.sharding import assign_shards, schedule, write_shards
from tests.llm.corpus import assert_same_columns, make_documents
from tests.tables import count_row_values, collect_dicts, collect_sorted_tuples


def get_shard_sizes(rows):
    """Return the sorted shard sizes, asserting that each shard's slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_schedule_assigns_each_size_to_least_loaded_shard():
    assert schedule([7, 6, 5, 4, 3], [0, 0, 0]) == [0, 1, 2, 2, 1]
    assert schedule([2, 2, 2], [5, 0, 0]) == [1, 2, 1]


def test_shard_sizes_match_greedy_largest_first_assignment(spark):
    rng, expected_sizes = Random(6), [0] * 5
    texts = [f"{n} " * rng.randint(1, 300) for n in range(200)]
    texts += rng.choices(texts[:10], k=60)
    for size in sorted(
        (n * (len(text) + 1) for text, n in Counter(texts).items()), reverse=True
    ):
        expected_sizes[expected_sizes.index(min(expected_sizes))] += size
    assert get_shard_sizes(
        collect_dicts(assign_shards(make_documents(spark, enumerate(texts)), 5))
    ) == sorted(expected_sizes)


def test_lanes_offset_large_groups_and_hot_group_gets_dedicated_shard(
    strained, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 50)
    rng = Random(0)
    texts = (
        [f"{n} " * rng.randint(1, 50) for n in range(1_500)]
        + ["hot " * 25] * 1_500
        + ["long" * 8_000]
    )
    rows = collect_dicts(
        assign_shards(make_documents(strained, enumerate(texts)), n_shards=5)
    )
    *balanced_sizes, hot_size = get_shard_sizes(rows)
    assert (
        hot_size == 101 * 1_500
        and balanced_sizes[-1] - balanced_sizes[0] < 0.005 * balanced_sizes[0]
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts)
    )
    reordered_df = make_documents(strained, list(enumerate(texts))[::-1])
    assert count_row_values(
        assign_shards(reordered_df, n_shards=5)
    ) == count_row_values(rows)


def test_medium_groups_across_many_lanes_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 8)
    large_texts = [f"{n:02}" * (500 + 5 * n) for n in range(16)] * 200
    medium_texts = [f"{n:04}" * 100 for n in range(300)] * 10
    texts = [*large_texts, *medium_texts, *map(str, range(30_000))]
    rows = collect_dicts(assign_shards(make_documents(spark, enumerate(texts))))
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and shard_sizes[-1] / shard_sizes[0] < 1.001
    assert len(rows) == len(texts) and len(
        {(texts[row["doc_id"]], row["shard"]) for row in rows}
    ) == len(set(texts))


def test_edge_case_rows_are_assigned_slots_and_written_to_their_shards(spark, out):
    docs_df = make_documents(
        spark, [(1, "é"), (1, "é"), (2, None), (3, ""), (None, "abc")]
    )
    assignments_df = assign_shards(docs_df, n_shards=2)
    expected = [
        (None, 4, zlib.crc32(b"abc")),
        *[(1, 3, zlib.crc32("é".encode()))] * 2,
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert (
        collect_sorted_tuples(assignments_df, "doc_id", "size", "text_crc32")
        == expected
    )
    assert get_shard_sizes(collect_dicts(assignments_df)) == [6, 6]
    write_shards(docs_df, out, n_shards=2)
    written_df = spark.read.parquet(out)
    assert collect_sorted_tuples(
        written_df.select("doc.doc_id", "shard")
    ) == collect_sorted_tuples(assignments_df, "doc_id", "shard")
    assert_same_columns(written_df.select("doc.*"), docs_df)


def test_sharding_job_balances_sample_corpus(spark, shop):
    shard_sizes = get_shard_sizes(collect_dicts(jobs.sharding(spark, shop)))
    assert len(shard_sizes) == 16 and shard_sizes[-1] < 1.001 * shard_sizes[0]


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(make_documents(spark, [])).collect() == []
