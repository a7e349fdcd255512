"""Keep the session dimension, partitioned by session start week, in sync with the fact table.

A session ID carries no time information, so a narrow index table bucketed by ID maps each session to its week.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fairfunnel.functions.clock import utc_day, week_start
from fairfunnel.operators import dimensions
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.plans.layout import DAY, partition_by_day, is_on_days
from fairfunnel.plans.skew import pick
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import Commit
from fairfunnel.sources.upserts import KeyScope, replace_rows
from fairfunnel.warehouse.fact_table import FACTS

SESSIONS = "dim_session"
SESSION_WEEKS = "session_weeks"


def _partition_by_week(sessions: DataFrame) -> DataFrame:
    return partition_by_day(sessions, week_start("started_at"))


def _get_session_weeks(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_uuid", week_start("started_at").alias("week_start"))


def _is_session_day(sessions: DataFrame) -> Column:
    """Return a partition filter matching every ``DAY`` on which any of the sessions was active."""
    spans: list[list[date]] = []
    for start, end in sorted(
        sessions.groupBy(utc_day("started_at"))
        .agg(F.max(utc_day("last_event_at")))
        .collect()
    ):
        if spans and (start - spans[-1][1]).days <= 1:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return expr(
        " OR ".join(
            [
                "false",
                *(
                    f"{DAY} BETWEEN DATE '{start}' AND DATE '{end}'"
                    for start, end in spans
                ),
            ]
        )
    )


def recompute_sessions(
    commit: Commit, affected_sessions: DataFrame, changed_days: Iterable[date]
) -> DataFrame:
    """Recompute ``affected_sessions`` from their facts, which must have changed only on ``changed_days``.

    Reads are pruned to the session partitions for their start weeks and the fact partitions for the days they span.
    Sessions with no remaining facts are deleted. Returns the updated rows for the rest.
    """
    if not commit.has(SESSION_WEEKS):
        sessions = commit.write(
            SESSIONS, _partition_by_week(dimensions.sessions(commit.read(FACTS)))
        )
        KeyScope(commit, "session_uuid").replace(
            SESSION_WEEKS, _get_session_weeks(sessions)
        )
        return sessions
    scope = KeyScope(commit, "session_uuid", affected_sessions)
    index_rows = materialize(scope.rows_in(SESSION_WEEKS), into=commit.work)
    week_counts = dict(index_rows.groupBy("week_start").count().collect())
    matched = pick(
        commit.read(SESSIONS, week_counts),
        index_rows.select("session_uuid"),
        sum(week_counts.values()),
    )
    existing_sessions = materialize(matched, into=commit.work)
    facts = scope.pick_from(
        commit.read(
            FACTS, is_on_days(changed_days) | _is_session_day(existing_sessions)
        )
    )
    updated_sessions = materialize(dimensions.sessions(facts), into=commit.work)
    run_concurrently(
        commit.store.spark,
        lambda: replace_rows(
            commit, SESSIONS, existing_sessions, updated_sessions, _partition_by_week
        ),
        lambda: scope.replace(
            SESSION_WEEKS, _get_session_weeks(updated_sessions), stored=index_rows
        ),
    )
    return updated_sessions
