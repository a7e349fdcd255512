"""Loads and checks shuffle only changed rows or compact hashes, not full tables. Limits are in bytes per row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, when, xxhash64

from fairfunnel.functions.clock import week_start
from fairfunnel.operators import dimensions
from fairfunnel.operators.constraints import (
    UNIQUE,
    ForeignKey,
    UniqueKey,
    count_violations,
)
from fairfunnel.operators.governance import ERASE_REQUEST, DataSubjects
from fairfunnel.operators.rules import RuleSet, Rule
from fairfunnel.plans import skew
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.layout import partition_by_day
from fairfunnel.policy import AS_OF
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import Store
from fairfunnel.sources.upserts import replace_rows
from fairfunnel.warehouse.fact_table import FACTS, load_facts
from fairfunnel.warehouse.migration import EVENT_ARRIVALS, load_events
from fairfunnel.warehouse.violation_ledger import VIOLATIONS, record_rule_runs
from tests.tables import timestamp_at, count_row_values, column, list_parquet_files
from tests.traffic import measure_shuffle_bytes


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def events(large, shop):
    return InputReader(large, shop).events


def test_key_filter_above_broadcast_limit_is_exact_and_shuffles_few_rows(
    large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 200)
    keys = large.range(0, 200_000, 200).select(
        when(col("id") > 0, col("id").cast("int")).alias("id")
    )
    filtered_df = skew.pick(large.range(100_000), keys, 1_000)
    assert measure_shuffle_bytes(large, filtered_df.collect) < 2 * 100_000
    assert column(filtered_df, "id") == [*range(200, 100_000, 200)]


def test_redelivered_events_are_deduplicated_by_fingerprint(large, events):
    store = Store(large)
    is_new = xxhash64("event_time") % 100 == 0
    new_rows = []
    with store.commit("first") as commit:
        EVENT_ARRIVALS.record(commit, events.filter(~is_new))
    with scratch_folder(large) as scratch_dir:
        shuffle_bytes = measure_shuffle_bytes(
            large,
            lambda: new_rows.extend(
                EVENT_ARRIVALS.unseen(store, events, scratch_dir).collect()
            ),
        )
    assert sorted(map(str, new_rows)) == sorted(
        map(str, events.filter(is_new).collect())
    )
    assert shuffle_bytes < 60 * events.count()


def test_user_erasure_does_not_shuffle(large, shop, events):
    inputs = InputReader(large, shop)
    remaining_df = DataSubjects(
        inputs.account_changes, ERASE_REQUEST, inputs.recommendations
    ).erased_from(events)
    assert measure_shuffle_bytes(large, remaining_df.toArrow) == 0
    assert 0 < remaining_df.count() < events.count()


def test_affected_facts_in_new_partitions_are_identified_without_shuffle(
    large, events, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 200)
    with Store(large).commit("load") as commit:
        _, affected_df = load_facts(commit, events, AS_OF)
        assert measure_shuffle_bytes(large, affected_df.toArrow) == 0
        assert affected_df.count() == commit.read(FACTS).count() > 0


def test_replace_rows_does_not_shuffle_unchanged_rows_in_affected_partitions(
    large, events
):
    def partition_by_week(df):
        return partition_by_day(df, week_start("received_at"))

    store = Store(large)
    is_changed = xxhash64("event_time") % 200 == 0
    stored_df = store.publish("rows", partition_by_week(events.distinct()))
    old_df = stored_df.filter(is_changed)
    updated_df = stored_df.filter(is_changed).withColumn("user_id", -col("user_id"))
    expected = count_row_values(stored_df.filter(~is_changed).union(updated_df))
    with store.commit("change") as commit:
        assert (
            measure_shuffle_bytes(
                large,
                lambda: replace_rows(
                    commit, "rows", old_df, updated_df, partition_by_week
                ),
            )
            < 20 * stored_df.count()
        )
    assert count_row_values(store.read("rows")) == expected


def test_uniqueness_check_does_not_shuffle_wide_keys(large):
    tables = {
        "facts": large.range(20_000).select(
            sha2(col("id").cast("string"), 256).alias("digest")
        )
    }
    assert (
        measure_shuffle_bytes(
            large, lambda: count_violations([UniqueKey("facts", ["digest"])], tables)
        )
        < 25 * 20_000
    )


def test_violations_are_counted_exactly_even_if_all_hashes_collide(large, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    rows = [
        ("a", 1, "b"),
        ("a", 2, "x"),
        ("b", 2, "y"),
        ("b", None, None),
        ("c", 3, "c"),
        (None, 4, None),
    ]
    tables = {"t": literal_frame(large, rows, "name string, id int, link string")}
    keys = [
        UniqueKey("t", ["name"]),
        UniqueKey("t", ["name"], UNIQUE),
        UniqueKey("t", ["id"]),
        UniqueKey("t", ["name", "id"], UNIQUE),
    ]
    assert [
        *count_violations(
            [*keys, ForeignKey("t", "link", "t", "name")], tables
        ).values()
    ] == [3, 2, 2, 0, 2]


def test_quality_run_shuffles_failing_rows_and_open_violations_once(large):
    rules = RuleSet(
        [
            Rule(
                "any",
                "Validity",
                "Low",
                "id >= 0",
                table_name="things",
                row_key="md5(string(id))",
            )
        ]
    )
    store = Store(large)
    snapshots = {
        timestamp_at(): large.range(10_000),
        timestamp_at(days=1): large.range(1_000, 11_000),
    }

    def run_rules(run_time):
        return record_rule_runs(
            store,
            rules,
            [run_time],
            lambda _: {"things": snapshots[run_time].union(large.range(5_000, 5_010))},
        )

    run_rules(timestamp_at())
    assert (
        measure_shuffle_bytes(large, lambda: run_rules(timestamp_at(days=1)))
        < 140 * 10_000
    )
    ledger = store.read(VIOLATIONS)
    expected = {
        (timestamp_at(), timestamp_at(days=1)): 1_000,
        (timestamp_at(), None): 9_000,
        (timestamp_at(days=1), None): 1_000,
    }
    assert (
        count_row_values(ledger, "captured_at", "resolved_at") == expected
        and len(count_row_values(ledger, "violation_id")) == 11_000
    )


def test_late_events_across_all_days_do_not_shuffle_existing_facts(
    large, events, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    store = Store(large)
    is_late = xxhash64("event_time") % 100 == 0
    with store.commit("first") as commit:
        load_events(commit, events.filter(~is_late), AS_OF, sessions=True)
    with store.commit("late") as commit:
        shuffle_bytes = measure_shuffle_bytes(
            large,
            lambda: load_events(commit, events.filter(is_late), AS_OF, sessions=True),
        )
    assert shuffle_bytes < 60 * events.count()
    assert count_row_values(store.read("dim_session")) == count_row_values(
        dimensions.sessions(store.read(FACTS))
    )


def test_hex_hashes_compress_to_near_binary_size(large, out):
    Store(large, out).publish(
        "hashes",
        large.range(20_000).select(sha2(col("id").cast("string"), 256).alias("h")),
    )
    assert sum(file.stat().st_size for file in list_parquet_files(out)) < 45 * 20_000
