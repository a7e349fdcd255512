"""Commits to output directories are atomic, and intermediate files stay on shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from fairfunnel.functions.clock import utc_day
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.layout import partition_by_day
from fairfunnel.sources import scratch
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import (
    APPEND,
    REPLACE,
    SUPERSEDED,
    Outputs,
    PublicationPendingError,
    Store,
)
from tests.faults import crash_at_commit, simulate_new_run, unreadable
from tests.tables import timestamp_at, column, list_parquet_files, collect_sorted_tuples


def publish(store, df, mode):
    with store.commit("test") as commit:
        commit.write("table", df, mode)


def test_appends_accumulate_until_table_is_replaced(spark, out):
    for start, mode, expected in [
        (0, APPEND, [0]),
        (1, APPEND, [0, 1]),
        (2, REPLACE, [2]),
        (3, APPEND, [2, 3]),
    ]:
        publish(Store(spark, out), spark.range(start, start + 1), mode)
        assert column(Store(spark, out).read("table"), "id") == expected


def test_failed_commit_is_not_visible_and_can_be_retried(spark, out):
    publish(Store(spark, out), spark.range(1), APPEND)
    with crash_at_commit(1):
        publish(Store(spark, out), spark.range(1, 2), APPEND)
    assert column(Store(spark, out).read("table"), "id") == [0]
    publish(Store(spark, out), spark.range(1, 2), APPEND)
    assert column(Store(spark, out).read("table"), "id") == [0, 1]


def test_second_concurrent_writer_fails_to_commit(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    publish(first_writer, spark.range(1), APPEND)
    with pytest.raises(FileExistsError):
        publish(second_writer, spark.range(5), APPEND)
    assert Store(spark, out).read("table").count() == 1


def test_preserves_unrelated_files_in_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        publish(Store(spark, str(tmp_path)), spark.range(1), REPLACE)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def write_daily_partitions(spark, out, rows, days_to_replace=()):
    with Store(spark, out).commit("test") as commit:
        partitioned = partition_by_day(
            literal_frame(spark, rows, "time timestamp, state string"), utc_day("time")
        )
        commit.write("table", partitioned, APPEND, replacing=days_to_replace)


@pytest.mark.parametrize("n_renames", range(1, 6))
def test_only_next_writer_recovers_commit_interrupted_between_renames(
    spark, out, monkeypatch, n_renames
):
    write_daily_partitions(
        spark,
        out,
        [
            (timestamp_at(), "old"),
            (timestamp_at(days=1), "kept"),
            (timestamp_at(days=2), "gone"),
        ],
    )
    unchanged_files = list_parquet_files(f"{out}/table.parquet/utc_day=2024-12-03")
    original_move = Location.move_to
    moves = []

    def move_or_crash(source, target):
        moves.append(target)
        if len(moves) > n_renames:
            raise OSError("simulated crash")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Location, "move_to", move_or_crash)
        write_daily_partitions(
            spark,
            out,
            [(timestamp_at(), "new"), (timestamp_at(days=1), "more")],
            [date(2024, 12, 2), date(2024, 12, 4)],
        )
    files_after_crash = list_parquet_files(out)
    for reader_cls in (Outputs, InputReader):
        with pytest.raises(PublicationPendingError):
            reader_cls(spark, out)
    assert list_parquet_files(out) == files_after_crash
    assert collect_sorted_tuples(Store(spark, out).read("table")) == [
        (timestamp_at(), "new"),
        (timestamp_at(days=1), "kept"),
        (timestamp_at(days=1), "more"),
    ]
    assert column(spark.read.parquet(f"{out}/table.parquet"), "state") == [
        "kept",
        "more",
        "new",
    ]
    assert unchanged_files < list_parquet_files(f"{out}/table.parquet")
    with unreadable(unchanged_files):
        assert column(
            Outputs(spark, out).read("table", [date(2024, 12, 2)]), "state"
        ) == ["new"]


def test_replace_deletes_only_files_written_by_current_run(spark, out):
    publish(Store(spark, out), spark.range(1), REPLACE)
    simulate_new_run()
    for start, mode in [(1, APPEND), (2, REPLACE), (3, REPLACE)]:
        publish(Store(spark, out), spark.range(start, start + 1), mode)
    assert column(spark.read.parquet(f"{out}/table.parquet"), "id") == [3]
    assert column(Store(spark, out).read_leftovers("table"), "id") == [0, 1]
    assert list_parquet_files(out) == list_parquet_files(
        f"{out}/table.parquet"
    ) | list_parquet_files(f"{out}/{SUPERSEDED}")


def test_commit_cleanup_retains_only_latest_notes_file(spark, out):
    store = Store(spark, out)
    for i in range(11):
        with store.commit("test") as commit:
            commit.notes["last"] = i
    assert Outputs(spark, out).notes == {"last": 10}
    assert [path.name for path in Path(out).rglob("[!.]*") if path.is_file()] == [
        "_notes.json"
    ]


def test_sift_publishes_valid_and_rejected_tables_even_if_one_is_empty(spark, out):
    with Store(spark, out).commit("test") as commit:
        commit.sift(spark.range(2).withColumn("reasons", lit("")), "good", "bad")
    assert collect_sorted_tuples(Store(spark, out).read("good")) == [(0,), (1,)]
    assert collect_sorted_tuples(Store(spark, out).read("bad"), "reasons") == []


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in file for file in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
