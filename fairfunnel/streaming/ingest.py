"""Ingest streaming events and export files into stored tables.

For jobs that take ``as_of``, omitting it validates each micro-batch against its processing time.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fairfunnel.operators.cleansing import ACCEPTED, REJECTED, validate_events
from fairfunnel.sources.store import APPEND, Commit, Store
from fairfunnel.streaming.runner import run_into
from fairfunnel.warehouse.fact_table import FACTS
from fairfunnel.warehouse.migration import load_events
from fairfunnel.warehouse.session_table import SESSIONS

LANDED = "landed_events"


def start_fact_load(
    stream_df: DataFrame,
    store: Store,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append new facts and quarantine invalid rows.

    Events are deduplicated against the fact table itself. The stream is stateless, so late events
    are loaded and late duplicates are detected regardless of their delay.
    """

    def load_batch(commit: Commit, batch_df: DataFrame) -> None:
        load_events(commit, batch_df, as_of or datetime.now(UTC))

    return run_into(store, FACTS, stream_df, load_batch, trigger_interval)


def start_session_upsert(
    stream_df: DataFrame,
    store: Store,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load facts as :func:`start_fact_load` does, and recompute the sessions affected by each micro-batch.

    Sessions are derived from the facts, so an event redelivered in a later batch has no effect, while a late event
    can still change a session's start time and user. An output directory needs only one of the two queries.
    """

    def load_batch(commit: Commit, batch_df: DataFrame) -> None:
        load_events(commit, batch_df, as_of or datetime.now(UTC), sessions=True)

    return run_into(store, SESSIONS, stream_df, load_batch, trigger_interval)


def start_quarantine(
    stream_df: DataFrame,
    store: Store,
    catalogue: DataFrame,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Route each event to the accepted or the rejected table. Both are written in the same commit."""

    def route_batch(commit: Commit, batch_df: DataFrame) -> None:
        validated_df = validate_events(batch_df, as_of or datetime.now(UTC), catalogue)
        commit.sift(validated_df, ACCEPTED, REJECTED, (APPEND, APPEND))

    return run_into(store, ACCEPTED, stream_df, route_batch, trigger_interval)


def start_export_load(
    exports_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the typed rows of each new export file."""
    return run_into(
        store,
        LANDED,
        exports_df,
        lambda commit, df: commit.write(LANDED, df, APPEND),
        trigger_interval,
    )
