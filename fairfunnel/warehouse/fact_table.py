"""Load raw events into the fact table so that each fact is stored exactly once."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, unix_micros, when

from fairfunnel.functions.clock import is_on_utc_days, utc_day
from fairfunnel.functions.validation import holds
from fairfunnel.operators.cleansing import validate_events
from fairfunnel.operators.facts import (
    FACT_KEY,
    id_bucket_start,
    to_fact_schema,
    is_valid_event,
    build_keyed_facts,
    deduplicate_hot_keys,
)
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.plans.layout import DAY, partition_by_day, count_rows_per_day
from fairfunnel.plans.skew import skew_join, pick
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import APPEND, Commit, TableSource

FACTS = "fact_event"
INVALID_EVENTS = "invalid_events"

# Metadata key for the list of days from which an erasure has deleted facts.
VACATED_DAYS = "vacated_days"


@dataclass(frozen=True)
class LoadCounts:
    """Row counts of a load by outcome, and the size of the fact table after the load."""

    n_received: int
    n_rejected: int
    n_duplicates: int
    n_inserted: int
    n_facts_after: int


def load_facts(
    commit: Commit, events_df: DataFrame, as_of: datetime
) -> tuple[set[date], DataFrame]:
    """Append the new facts in ``events_df``, quarantine invalid rows, and return the affected days and facts.

    A duplicate received earlier than the stored row replaces it and keeps its id, so the table does not
    depend on batch order. The :class:`LoadCounts` are recorded in the commit metadata under ``load``.
    """
    is_valid = is_valid_event(as_of)
    arrival_micros = unix_micros("received_at")
    daily_stats = (
        events_df.groupBy(utc_day(when(is_valid, col("event_time"))).alias("day"))
        .agg(
            count("*").alias("n"),
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
        )
        .fillna(0)
        .collect()
    )
    counts_by_day = {row.day: row.n for row in daily_stats if row.day is not None}
    n_received = sum(row.n for row in daily_stats)
    n_valid = sum(counts_by_day.values())
    previous_load = (
        commit.notes["load"]
        if commit.has(FACTS)
        else {"n_facts_after": 0, "last_arrival": 0}
    )

    incoming_df = deduplicate_hot_keys(
        to_fact_schema(events_df.filter(is_valid)), events_df, n_valid
    )
    # A redelivered event keeps its original event time however late it arrives, so no other partitions are read.
    existing_days = commit.days(FACTS, counts_by_day)
    facts_df = build_keyed_facts(
        incoming_df,
        counts_by_day,
        (
            _read_candidate_duplicates(
                commit, incoming_df, counts_by_day, existing_days
            )
            if existing_days
            else None
        ),
    )
    out_of_order = any(
        row.day in existing_days and row.first <= previous_load["last_arrival"]
        for row in daily_stats
    )
    n_inserted, n_rejected = run_concurrently(
        events_df.sparkSession,
        lambda: _write_facts(commit, facts_df, out_of_order),
        lambda: commit.write(
            INVALID_EVENTS,
            validate_events(events_df.filter(~holds(is_valid)), as_of).hint(
                "rebalance"
            ),
            APPEND,
        ).count(),
    )
    counts = LoadCounts(
        n_received,
        n_rejected,
        n_valid - n_inserted,
        n_inserted,
        previous_load["n_facts_after"] + n_inserted,
    )
    if counts.n_duplicates < 0 or n_valid + n_rejected != n_received:
        raise RuntimeError(f"the written rows do not add up to the input: {counts}")
    last_arrival = max(
        [previous_load["last_arrival"], *(row.last for row in daily_stats)]
    )
    commit.notes["load"] = asdict(counts) | {"last_arrival": last_arrival}
    # Only existing partitions need a key lookup, since every fact in a new partition is affected.
    keys_df = incoming_df.filter(is_on_utc_days("event_time", existing_days)).select(
        *FACT_KEY
    )
    matched_df = pick(
        commit.read(FACTS, existing_days),
        keys_df,
        sum(counts_by_day[day] for day in existing_days),
    )
    return set(counts_by_day), commit.read(
        FACTS, counts_by_day.keys() - existing_days
    ).unionByName(matched_df)


def find_events_missing_facts(
    tables: TableSource,
    log_df: DataFrame,
    new_df: DataFrame,
    as_of: datetime,
    scratch_dir: Location,
) -> DataFrame:
    """Materialize in ``scratch_dir`` the valid events outside ``new_df`` that have no fact, on days with erasures.

    This includes events once dropped as duplicates of an erased user's event, which become facts if redelivered.
    """
    days = [date.fromisoformat(day) for day in tables.notes.get(VACATED_DAYS, [])]
    candidates_df = log_df.filter(
        is_on_utc_days("event_time", days) & is_valid_event(as_of)
    )
    keyed_df = candidates_df.withColumns(
        {"session_uuid": lower("user_session"), "event_type_code": col("event_type")}
    )
    unmatched_df = skew_join(
        keyed_df.select(*FACT_KEY),
        tables.read(FACTS, days).select(*FACT_KEY),
        FACT_KEY,
        "left_anti",
    )
    missing_keys_df = materialize(unmatched_df.distinct(), into=scratch_dir)
    events_df = pick(keyed_df, missing_keys_df, missing_keys_df.count()).select(
        *log_df.columns
    )
    return materialize(
        events_df.subtract(new_df.filter(is_on_utc_days("event_time", days))),
        into=scratch_dir,
    )


def _read_candidate_duplicates(
    commit: Commit,
    incoming_df: DataFrame,
    counts_by_day: Mapping[date, int],
    existing_days: Iterable[date],
) -> DataFrame:
    """Read the stored facts that an incoming row could duplicate or have an id collision with."""
    buckets_df = incoming_df.filter(is_on_utc_days("event_time", existing_days)).select(
        id_bucket_start().alias("id_cell")
    )
    existing_df = commit.read(FACTS, existing_days).withColumn(
        "id_cell", id_bucket_start()
    )
    return pick(
        existing_df, buckets_df, sum(counts_by_day[day] for day in existing_days)
    ).drop("id_cell")


def _write_facts(commit: Commit, facts_df: DataFrame, out_of_order: bool) -> int:
    """Append new facts, rewrite the day partitions in which a fact is replaced, and return the number inserted."""
    updates_df = facts_df.filter(~col("is_new"))
    days_to_rewrite = (
        count_rows_per_day(updates_df, "event_time") if out_of_order else {}
    )
    output_df = facts_df.drop("is_new")
    n_rewritten = 0
    if days_to_rewrite:
        existing_df = commit.read(FACTS, days_to_rewrite)
        unchanged_df = existing_df.join(
            updates_df.drop(DAY), list(FACT_KEY), "left_anti"
        )
        output_df = output_df.unionByName(
            partition_by_day(unchanged_df, utc_day("event_time"))
        )
        n_rewritten = existing_df.count()
    return (
        commit.write(FACTS, output_df, APPEND, replacing=days_to_rewrite).count()
        - n_rewritten
    )
