"""Record nightly fairness metrics idempotently, and audit the models using only stored warehouse data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fairfunnel.functions.clock import timestamp_literal, to_utc, utc_day
from fairfunnel.functions.conversion import is_view_or_purchase
from fairfunnel.operators import assessment
from fairfunnel.operators.fairness import MODEL_WEEK
from fairfunnel.operators.governance import JOIN_DEMOGRAPHIC
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.plans.ranking import with_surrogate_key
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import APPEND, Commit, Store
from fairfunnel.warehouse.audit_trail import record_access, record_decisions
from fairfunnel.warehouse.fact_table import FACTS
from fairfunnel.warehouse.provenance_tables import RECOMMENDATIONS
from fairfunnel.warehouse.weekly_impact import LEDGER

OUTCOMES = "weekly_outcomes"
DECISIONS = "audit_decisions"
LEDGER_COLUMNS = (
    "metric_id",
    *MODEL_WEEK,
    "metric_type",
    "metric_value",
    "threshold",
    "evaluated_at",
)


def filter_by_evaluation_date(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows evaluated on the UTC date of ``as_of``."""
    return df.filter(utc_day("evaluated_at") == to_utc(as_of).date())


def record_metrics_once(
    store: Store,
    ledger: str,
    evaluate_metrics: Callable[[Commit], DataFrame],
    as_of: datetime,
    *,
    demographics: str = "user_location",
    conclude: Callable[[Commit, DataFrame], None] | None = None,
) -> DataFrame:
    """Append the run date's evaluated metrics to a ledger unless already recorded, and return the stored rows.

    Alerts for failed metrics, the audit entry for the ``demographics`` join, and any writes by the ``conclude``
    callback, which receives the recorded metrics, are part of the same commit.
    """
    if (
        cohort_source := store.notes.get(f"{ledger}_demographics", demographics)
    ) != demographics:
        raise ValueError(
            f"the cohorts of {ledger} in {store.root} come from {cohort_source}; use another folder"
        )
    run_date = to_utc(as_of).date()
    recorded_dates = store.notes.get(f"{ledger}_nights", [])
    if str(run_date) not in recorded_dates:
        with store.commit(f"{ledger}-{run_date}") as commit:
            metrics = with_surrogate_key(
                evaluate_metrics(commit),
                "metric_id",
                [*MODEL_WEEK, "metric_type"],
                commit.number,
            )
            recorded_metrics, _ = run_concurrently(
                store.spark,
                lambda: commit.write(
                    ledger,
                    metrics.withColumn("evaluated_at", timestamp_literal(as_of)),
                    APPEND,
                ),
                lambda: record_access(
                    commit, JOIN_DEMOGRAPHIC, demographics, f"evaluation of {ledger}"
                ),
            )
            commit.write(
                f"{ledger}_alerts",
                recorded_metrics.filter(~col("passed")).select(*LEDGER_COLUMNS),
                APPEND,
            )
            if conclude:
                conclude(commit, recorded_metrics)
            commit.notes |= {
                f"{ledger}_nights": [*recorded_dates, str(run_date)],
                f"{ledger}_demographics": demographics,
            }
    return filter_by_evaluation_date(store.read(ledger), as_of)


def run_nightly_audit(store: Store, as_of: datetime) -> DataFrame:
    """Record all four metrics and a gate decision per model, and return the run date's weekly conversion outcomes.

    Cohorts are based on the census data for each user's current address. Undefined metrics are omitted.
    """
    evaluated_at = timestamp_literal(as_of).alias("evaluated_at")

    def evaluate_metrics(commit: Commit) -> DataFrame:
        facts = commit.read(FACTS).filter(is_view_or_purchase("event_type_code"))
        recommendations = commit.read(RECOMMENDATIONS)
        cohort_sources = commit.read("user_address").filter("is_current"), commit.read(
            "ref_census_acs"
        )
        attributed_facts = assessment.with_census_cohort(
            assessment.get_attributed_facts(facts, recommendations), *cohort_sources
        )
        attributed_facts = materialize(attributed_facts, into=commit.work)
        commit.write(
            OUTCOMES,
            assessment.compute_weekly_outcomes(attributed_facts).select(
                "*", evaluated_at
            ),
            APPEND,
        )
        purchases = assessment.with_census_cohort(
            facts.filter("event_type_code = 'purchase'"), *cohort_sources
        )
        facts_with_cohort = (
            df.filter(isnotnull("is_high")) for df in (attributed_facts, purchases)
        )
        return assessment.build_scorecard(*facts_with_cohort, recommendations).filter(
            isnotnull("metric_value")
        )

    def write_decisions(commit: Commit, metrics: DataFrame) -> None:
        decisions = assessment.evaluate_model_gates(
            metrics, commit.read("dim_model_version"), as_of
        )
        record_decisions(
            commit, commit.write(DECISIONS, decisions.select("*", evaluated_at), APPEND)
        )

    record_metrics_once(
        store,
        LEDGER,
        evaluate_metrics,
        as_of,
        demographics="ref_census_acs",
        conclude=write_decisions,
    )
    return filter_by_evaluation_date(store.read(OUTCOMES), as_of).drop("evaluated_at")
