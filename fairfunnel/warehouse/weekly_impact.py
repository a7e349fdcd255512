"""Evaluate the fairness ledger incrementally, recomputing only weeks whose inputs changed since the last nightly run.

A week's metric depends on its valid views and purchases, the recommendations made up to the end of the week, and
the location overlay. A single scan computes a digest of each input without shuffling the source rows. Weeks with
an unchanged digest reuse their metrics, so the joins cover only weeks affected by new or late-arriving data.
"""

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_date

from fairfunnel.functions.clock import to_utc, utc_day, week_start
from fairfunnel.functions.conversion import is_view_or_purchase
from fairfunnel.functions.hashing import fingerprint
from fairfunnel.operators.assessment import recommended_facts
from fairfunnel.operators.facts import get_valid_deliveries
from fairfunnel.operators.fairness import compute_weekly_model_impact
from fairfunnel.plans.frames import union_all
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Commit

LEDGER = "fairness_metric"
_LAST_EVALUATION = f"{LEDGER}_last_evaluation"


def _week_number(time: str) -> Column:
    return unix_date(week_start(time))


def compute_week_digests(inputs: InputReader, as_of: datetime) -> dict[int, str]:
    """Return a digest of the metric's inputs for each week with facts, keyed by the week's Monday in epoch days."""
    sources = {
        "events": (
            get_valid_deliveries(inputs.events.filter(is_view_or_purchase()), as_of),
            _week_number("event_time"),
        ),
        "recommendations": (inputs.recommendations, _week_number("rec_timestamp")),
        "locations": (
            inputs.locations.select("user_id", "pct_minority"),
            lit(None).cast("int"),
        ),
    }
    row_hashes = union_all(
        df.select(
            lit(name).alias("source"),
            week.alias("week"),
            fingerprint(df.columns).alias("hash"),
        )
        for name, (df, week) in sources.items()
    )
    checksums = (
        row_hashes.groupBy("source", "week")
        .agg(F.sum(col("hash").cast("decimal(38,0)")))
        .collect()
    )

    def compute_digest(week: int) -> str:
        dependencies = (
            f"{source} {source_week} {checksum}"
            for source, source_week, checksum in checksums
            if source_week in (week, None)
            or (source == "recommendations" and source_week < week)
        )
        return hashlib.sha256("\n".join(sorted(dependencies)).encode()).hexdigest()

    return {
        week: compute_digest(week)
        for source, week, _ in checksums
        if source == "events"
    }


def compute_current_impact(
    commit: Commit, inputs: InputReader, as_of: datetime
) -> DataFrame:
    """Return the disparate impact per model and week, where defined, for ``commit`` to append to the ledger."""

    def evaluate(events: DataFrame) -> DataFrame:
        facts = recommended_facts(
            events, inputs.recommendations, inputs.locations, as_of
        )
        return compute_weekly_model_impact(facts).filter(isnotnull("metric_value"))

    if commit.store.is_temporary:
        return evaluate(inputs.events)
    digests = compute_week_digests(inputs, as_of)
    last_run = commit.notes.get(_LAST_EVALUATION, {"digests": []})
    commit.notes[_LAST_EVALUATION] = {
        "night": str(to_utc(as_of).date()),
        "digests": sorted(digests.values()),
    }
    unchanged = [
        week for week, digest in digests.items() if digest in last_run["digests"]
    ]
    if not unchanged:
        return evaluate(inputs.events)
    recomputed = evaluate(
        inputs.events.filter(~_week_number("event_time").isin(unchanged))
    )
    previous = commit.read(LEDGER).filter(
        utc_day("evaluated_at") == lit(last_run["night"]).cast("date")
    )
    return recomputed.unionByName(
        previous.filter(unix_date("week_start").isin(unchanged)).select(
            recomputed.columns
        )
    )
