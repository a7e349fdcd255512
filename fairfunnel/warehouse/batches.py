"""Split a log's new rows into batches by arrival time, and load each batch in a separate commit."""

from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairfunnel.functions.clock import timestamp_literal, week_start
from fairfunnel.functions.validation import holds
from fairfunnel.plans.frames import count_table_rows, literal_frame
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import Commit, Store
from fairfunnel.warehouse import migration
from fairfunnel.warehouse.erasures import exclude_erased_users
from fairfunnel.warehouse.fact_table import (
    FACTS,
    VACATED_DAYS,
    LoadCounts,
    find_events_missing_facts,
)
from fairfunnel.warehouse.migration import CHANGE_ARRIVALS, EVENT_ARRIVALS, PRICES
from fairfunnel.warehouse.session_table import SESSIONS

GROWING_TABLES = (
    FACTS,
    SESSIONS,
    "dim_brand",
    "dim_category",
    "product",
    PRICES,
    "user",
)


class _Batch(NamedTuple):
    events: DataFrame
    changes: DataFrame
    redelivered: DataFrame | None


def load_weekly(store: Store, log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Load a log's new events by arrival week, and return the :class:`LoadCounts` of each ``batch_week``.

    The new events are first staged once, partitioned by week, so that each batch reads only its own partition.
    """
    *additive_fields, size_field = count_fields = [
        field.name for field in fields(LoadCounts)
    ]
    with scratch_folder(store.spark) as scratch_dir:
        new_events_df = EVENT_ARRIVALS.unseen(store, log_df, scratch_dir).withColumn(
            "week", week_start("received_at")
        )
        staged_df = materialize(new_events_df, split_by=["week"], into=scratch_dir)
        for week in sorted(
            (week for (week,) in staged_df.select("week").distinct().collect()), key=str
        ):
            with store.commit(f"week-{week}") as commit:
                migration.load_events(
                    commit,
                    staged_df.filter(col("week").eqNullSafe(week)).drop("week"),
                    as_of,
                )
                counts, totals = commit.notes["load"], commit.notes.setdefault(
                    "weekly_loads", {}
                ).setdefault(str(week), {})
                totals |= {
                    name: totals.get(name, 0) + counts[name] for name in additive_fields
                } | {size_field: counts[size_field]}
    rows = [
        (week, *(totals[name] for name in count_fields))
        for week, totals in store.notes.get("weekly_loads", {}).items()
    ]
    report_df = literal_frame(
        store.spark,
        rows,
        ", ".join(["batch_week string", *(f"{name} bigint" for name in count_fields)]),
    )
    return report_df.withColumn("batch_week", col("batch_week").try_cast("date"))


def load_warehouse(
    store: Store, inputs: InputReader, cutoffs: Sequence[datetime], as_of: datetime
) -> DataFrame:
    """Load the rows that arrived before each cutoff in order, then the rest, and return a report of all loads so far.

    If the warehouse does not exist yet, the first load runs the migration. Completed loads are not repeated;
    late rows that belong to one go into a subsequent load, regardless of their arrival timestamp.
    """
    completed_cutoffs = [
        load["until"] for load in store.notes.get("warehouse_loads", [])
    ]
    pending_cutoffs = [
        cutoff
        for cutoff in sorted(cutoffs)
        if cutoff.isoformat() not in completed_cutoffs
    ]
    batch_expr = sum(
        (
            holds(col("received_at") >= timestamp_literal(cutoff)).cast("int")
            for cutoff in pending_cutoffs
        ),
        lit(0),
    )
    log_df = exclude_erased_users(store, inputs.events)
    changes_df = exclude_erased_users(store, inputs.account_changes)
    with scratch_folder(store.spark) as scratch_dir:
        events_df, redelivered_df = log_df, None
        if migration.is_migrated(store):
            events_df, changes_df = EVENT_ARRIVALS.unseen(
                store, log_df, scratch_dir
            ), CHANGE_ARRIVALS.unseen(store, changes_df, scratch_dir)
        events_df = materialize(
            events_df.withColumn("batch", batch_expr),
            split_by=["batch"],
            into=scratch_dir,
        )
        if store.notes.get(VACATED_DAYS):
            redelivered_df = find_events_missing_facts(
                store, log_df, events_df.drop("batch"), as_of, scratch_dir
            )
        for batch_no, until in enumerate(
            [*(cutoff.isoformat() for cutoff in pending_cutoffs), None]
        ):
            batch_events_df = events_df.filter(col("batch") == batch_no).drop("batch")
            batch = _Batch(
                batch_events_df,
                changes_df.filter(batch_expr == batch_no),
                redelivered_df,
            )
            if until not in completed_cutoffs or not all(
                df is None or df.isEmpty() for df in batch
            ):
                with store.commit("warehouse-load") as commit:
                    _load_batch(commit, inputs, batch, until, as_of)
            redelivered_df = None
    rows = [
        (load_no, table, *stats)
        for load_no, load in enumerate(store.notes["warehouse_loads"])
        for table, stats in load["tables"].items()
    ]
    return literal_frame(
        store.spark,
        rows,
        "load_no int, table_name string, n_rows long, n_added long, n_removed long",
    )


def _get_row_counts(commit: Commit) -> dict[str, int]:
    return dict(
        count_table_rows(
            {table: commit.read(table) for table in GROWING_TABLES}
        ).collect()
    )


def _load_batch(
    commit: Commit,
    inputs: InputReader,
    batch: _Batch,
    until: str | None,
    as_of: datetime,
) -> None:
    """Apply one batch and record total, added and removed rows per table. Only price intervals can be removed."""
    n_before, n_removed = dict.fromkeys(GROWING_TABLES, 0), dict.fromkeys(
        GROWING_TABLES, 0
    )
    if migration.is_migrated(commit):
        n_before = _get_row_counts(commit)
        price_changes_df = migration.apply_batch(
            commit, batch.events, batch.changes, as_of, batch.redelivered
        )
        n_removed[PRICES] = price_changes_df.filter("action = 'delete'").count()
    else:
        migration.migrate(commit, inputs, batch.events, batch.changes, as_of)
    stats = {
        table: [n, n - n_before[table] + n_removed[table], n_removed[table]]
        for table, n in _get_row_counts(commit).items()
    }
    commit.notes.setdefault("warehouse_loads", []).append(
        {"until": until, "tables": stats}
    )
