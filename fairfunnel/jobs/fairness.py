"""Audit whether shoppers in high-minority areas see more expensive products or convert less often."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from fairfunnel import reports
from fairfunnel.functions.clock import timestamp_literal, quarter_start
from fairfunnel.functions.conversion import COHORT_COUNT_COLUMNS
from fairfunnel.operators import (
    anonymity,
    assessment,
    dimensions,
    exposure,
    fairness,
    geography,
    inference,
    sequential,
)
from fairfunnel.operators.assessment import MODEL_QUARTER
from fairfunnel.operators.facts import (
    FACT_KEY,
    extract_distinct_facts,
    with_demographics,
)
from fairfunnel.operators.fairness import MODEL_WEEK
from fairfunnel.operators.funnels import compute_zip_funnels
from fairfunnel.operators.governance import JOIN_DEMOGRAPHIC, get_erasure_requests
from fairfunnel.operators.provenance import deduplicate_recommendations
from fairfunnel.plans.frames import run_concurrently, records, union_all
from fairfunnel.policy import AS_OF, SEED
from fairfunnel.sources.feeds import get_latest_census
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import Commit, Store
from fairfunnel.warehouse import nightly_audit, privacy
from fairfunnel.warehouse.audit_trail import record_access, record_decisions
from fairfunnel.warehouse.nightly_audit import LEDGER_COLUMNS, record_metrics_once
from fairfunnel.warehouse.provenance_tables import ensure_warehouse
from fairfunnel.warehouse.weekly_impact import LEDGER, compute_current_impact

SCORECARD_TABLE = "fairness_scorecard"


def disparate_impact_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare view-to-purchase rates between areas above 50% minority share and those at or below it.

    Returns one row aggregated over all event-location pairs: the counts, the ratio of the unrounded
    rates, the percentage shortfall, and whether the ratio meets the four-fifths rule.
    """
    inputs = InputReader(spark, data_dir)
    return fairness.compute_binary_impact(inputs.events, inputs.locations)


def disparate_impact_interval(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the disparate impact ratio.

    Resamples users rather than events, because a few heavy users could push the ratio below the
    threshold. An interval that excludes 1 indicates a statistically significant gap.
    """
    inputs = InputReader(spark, data_dir)
    return inference.bootstrap_impact_interval(
        inputs.events, inputs.locations, seed=seed
    )


def conversion_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of price and cohort on conversion using logistic regression.

    Every view and purchase with a positive price is an observation. Returns odds ratios for the
    intercept, log price and high cohort; the last measures the gap after controlling for price.
    """
    inputs = InputReader(spark, data_dir)
    return inference.estimate_conversion_odds_ratios(inputs.events, inputs.locations)


def conversion_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohort conversion rates within price deciles to test whether price explains the gap.

    Each band contains a tenth of all views. If the high cohort converted less only because it sees
    more expensive products, ``di_ratio`` would be near 1 in every band.
    """
    inputs = InputReader(spark, data_dir)
    return exposure.compute_price_band_conversion(inputs.events, inputs.locations)


def exposure_kl_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly Kullback-Leibler divergence between the cohorts' viewed-price distributions.

    Distributions can differ even when their means are equal. KL(high || low) is measured in nats over
    60 bins shared by all weeks; 0 means no difference.
    """
    inputs = InputReader(spark, data_dir)
    return exposure.compute_weekly_price_divergence(inputs.events, inputs.locations)


def price_exposure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' mean viewed price, overall and within each top-level category.

    Categories come from the catalogue. A ratio above 1 overall but near 1 within categories means that
    the gap comes from category mix rather than from higher prices within a category.
    """
    inputs = InputReader(spark, data_dir)
    return exposure.compute_category_exposure(
        inputs.events, inputs.locations, inputs.catalogue
    )


def recommended_price_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model version recommends more expensive products to the high cohort.

    Uses the list prices of recommended products, regardless of later user actions, to isolate the model's
    contribution to exposure. Returns each cohort's count, mean and median, and the ratio of the means.
    """
    inputs = InputReader(spark, data_dir)
    return exposure.compute_recommendation_exposure(
        deduplicate_recommendations(inputs.recommendations),
        inputs.locations,
        inputs.catalogue,
    )


def equal_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation recall between the cohorts.

    Recall is the share of a cohort's distinct user-product purchases that any model recommended before
    the first purchase. Returns one row with the counts and the ratio of the two shares.
    """
    inputs = InputReader(spark, data_dir)
    return fairness.compute_equal_opportunity(
        fairness.get_first_purchases(inputs.events, inputs.locations),
        inputs.recommendations,
    )


def funnel_by_address_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts using each user's address as of the event time.

    Returns one row per ZIP code. ``n_moved_since`` counts the events whose user has since moved,
    which measures the misattribution in audits that use current addresses.
    """
    inputs = InputReader(spark, data_dir)
    return compute_zip_funnels(
        inputs.events, dimensions.stated_addresses(inputs.account_changes)
    )


def _census_counts(inputs: InputReader) -> DataFrame:
    """Return the census counts, materialized so Spark does not estimate their size from all raw responses."""
    return materialize(
        dimensions.parse_census_counts(get_latest_census(inputs.responses))
    )


def census_disparate_impact(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit weekly conversion using current addresses and census data, excluding unmatched users.

    This audit does not depend on the location overlay. An area is in the high cohort if Black and
    Hispanic residents make up more than half of its population in the census for the fact's year.
    """
    inputs = InputReader(spark, data_dir)
    addresses = dimensions.get_current_addresses(inputs.account_changes)
    return fairness.compute_weekly_census_impact(
        extract_distinct_facts(inputs.events, as_of), addresses, _census_counts(inputs)
    )


def event_with_demographics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Return the audit-only view of facts enriched with ZIP code and census data, and log the access.

    Adds the user's current ZIP code and its income and minority share (0 to 100) for the fact's year.
    The share is 0 without a census match, so filter out unmatched rows before assigning cohorts. The
    recommender must never read this view.
    """
    inputs = InputReader(spark, data_dir)
    census = dimensions.census_profile(_census_counts(inputs))
    facts = extract_distinct_facts(inputs.events, as_of).select(
        *FACT_KEY, "user_id", "price_at_event"
    )
    with Store(spark, out_dir).commit("demographic-view") as commit:
        record_access(
            commit, JOIN_DEMOGRAPHIC, "v_event_with_demographics", "audit query"
        )
    return with_demographics(
        facts, dimensions.get_current_addresses(inputs.account_changes), census
    )


def _recommended_facts(inputs: InputReader, as_of: datetime) -> DataFrame:
    return assessment.recommended_facts(
        inputs.events, inputs.recommendations, inputs.locations, as_of
    )


def _weekly_impact(inputs: InputReader, as_of: datetime) -> DataFrame:
    return fairness.compute_weekly_model_impact(_recommended_facts(inputs, as_of))


def nightly_fairness_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Record disparate impact per model version and week in the ledger, and alert below 0.85.

    Idempotent per UTC date of ``as_of``: a rerun returns the recorded rows. Each nightly run records
    all weeks, reusing the previous night's metrics for weeks whose inputs are unchanged.
    """

    def compute_metrics(commit: Commit) -> DataFrame:
        impact = compute_current_impact(commit, InputReader(spark, data_dir), as_of)
        return assessment.build_ledger_entries(impact, assessment.DISPARATE_IMPACT)

    ledger_entries = record_metrics_once(
        Store(spark, out_dir), LEDGER, compute_metrics, as_of
    )
    return ledger_entries.select(
        *MODEL_WEEK, *COHORT_COUNT_COLUMNS, "metric_value", "passed"
    )


def _record_scorecard(store: Store, inputs: InputReader, as_of: datetime) -> DataFrame:
    def compute_metrics(_: Commit) -> DataFrame:
        facts = materialize(_recommended_facts(inputs, as_of))
        purchases = assessment.get_purchase_facts(
            inputs.events, inputs.locations, as_of
        )
        return assessment.build_scorecard(facts, purchases, inputs.recommendations)

    return record_metrics_once(store, SCORECARD_TABLE, compute_metrics, as_of)


def fairness_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Record conversion, price divergence, price ratio and equal opportunity per model version and week.

    Each metric is checked against its own threshold. Idempotent per UTC date of ``as_of``.
    Undefined metrics are recorded as null but not returned.
    """
    scorecard = _record_scorecard(
        Store(spark, out_dir), InputReader(spark, data_dir), as_of
    )
    return scorecard.filter(isnotnull("metric_value")).drop("metric_id", "evaluated_at")


def fairness_ledger_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Block model versions with any failed or missing metric in the stored ledgers, and report the causes.

    If ``data_dir`` contains events, the nightly scorecard is recorded first. The decision itself needs only the
    ledgers and ``model_versions``, and uses the latest evaluation of each metric. ``gate_causes`` lists each
    blocking value and its threshold. When run from the CLI, the job fails if any model is blocked.
    """
    store = Store(spark, out_dir)
    inputs = InputReader(spark, data_dir)
    if inputs.has("ecommerce_events") or not (
        store.has(SCORECARD_TABLE) or store.has(LEDGER)
    ):
        _record_scorecard(store, inputs, as_of)
    ledger = union_all(
        store.read(table).select(*LEDGER_COLUMNS, "passed")
        for table in (SCORECARD_TABLE, LEDGER)
        if store.has(table)
    )
    gate_metrics = assessment.get_gate_metrics(ledger, inputs.models, as_of)
    with store.commit("ledger-gate") as commit:
        causes = gate_metrics.filter("passed IS NOT TRUE").drop("passed")
        written_tables = commit.write_all(
            gate_decisions=assessment.evaluate_weekly_gates(gate_metrics),
            gate_causes=causes,
        )
        blocking_weeks = collect_list(
            when(size("causes") > 0, struct("week_start", "causes"))
        )
        decisions_by_model = written_tables["gate_decisions"].groupBy(
            "model_version_id", "blocked"
        )
        record_decisions(
            commit,
            decisions_by_model.agg(sort_array(blocking_weeks).alias("blocking_weeks")),
        )
    return store.read("gate_decisions")


def model_deployment_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Block model versions whose fairness metric is below the threshold or missing in any deployed week.

    Each decision is logged and published with its blocking weeks. When run from the CLI, the job
    fails if any model is blocked.
    """
    inputs = InputReader(spark, data_dir)
    deployed_weeks = fairness.evaluate_deployed_weeks(
        inputs.models, _weekly_impact(inputs, as_of), as_of
    )
    decisions = fairness.deployment_decisions(inputs.models, deployed_weeks)
    with Store(spark, out_dir).commit("deployment-gate") as commit:
        record_decisions(commit, commit.write("deployment_decisions", decisions))
    return commit.store.read("deployment_decisions").drop("blocking_weeks")


def warehouse_nightly_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Audit the stored warehouse: record all four fairness metrics, evaluate each model and log the decisions.

    First builds the warehouse if it is missing and processes any erasure requests in ``data_dir``. The audit itself
    reads only the warehouse, so ``data_dir`` may be empty. A failed metric, or a deployed week with a missing metric,
    blocks the model and fails the job when run from the CLI. Each UTC date of ``as_of`` is audited once. Returns
    each model's weekly conversion by census cohort.
    """
    store = Store(spark, out_dir)
    inputs = InputReader(spark, data_dir)
    ensure_warehouse(inputs, store, as_of)
    if inputs.has("account_changes"):
        privacy.process_privacy_requests(
            store, get_erasure_requests(inputs.account_changes)
        )
    return nightly_audit.run_nightly_audit(store, as_of)


def sequential_fairness_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Block a model once a 95% confidence sequence shows its disparate impact ratio is below the threshold.

    Returns each model's running counts, bounds and decision per day. Unlike a weekly ratio, this gate can be checked
    nightly without inflating the false positive rate. When run from the CLI, the job fails if any model is blocked.
    """
    running_counts = sequential.compute_running_counts(
        _recommended_facts(InputReader(spark, data_dir), as_of)
    )
    with Store(spark, out_dir).commit("sequential-gate") as commit:
        commit.write("sequential_decisions", sequential.with_decisions(running_counts))
        record_access(
            commit, JOIN_DEMOGRAPHIC, "user_location", "sequential fairness gate"
        )
    return commit.store.read("sequential_decisions")


def anonymous_audit_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Publish k-anonymous (k = 10) funnel metrics with demographics for external auditors.

    ``audit_release`` has each equivalence class's bounds, size and metrics, with no personal identifiers.
    ``release_coverage`` accounts for the suppressed facts, and ``release_detail_lost`` reports the information loss.
    Nothing is published unless every class meets the minimum size and the fact counts reconcile. Returns the
    restricted table that maps users to classes.
    """
    inputs = InputReader(spark, data_dir)
    user_activity = materialize(
        anonymity.aggregate_user_activity(
            extract_distinct_facts(inputs.events, as_of), inputs.locations
        )
    )
    user_classes = materialize(anonymity.anonymous_classes(user_activity))
    with Store(spark, out_dir).commit("audit-release") as commit:
        release = commit.write(
            "audit_release", anonymity.build_anonymized_release(user_classes)
        )
        anonymity.validate_release(
            release,
            commit.write(
                "release_coverage", anonymity.compute_release_coverage(user_classes)
            ),
            user_activity,
        )
        commit.write("release_detail_lost", anonymity.compute_information_loss(release))
        members = user_classes.select(
            "user_id",
            "n_facts",
            "released",
            "class_id",
            "class_size",
            *anonymity.BOUNDS
        )
        commit.write("release_members", members, restricted=True)
        record_access(
            commit,
            JOIN_DEMOGRAPHIC,
            "user_location",
            "anonymous release to outside auditors",
        )
    return commit.store.read("release_members")


def quarterly_bias_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Compile bias audit evidence per model version and calendar quarter for an external auditor.

    Covers selection and scoring rates with their impact ratios, users who could not be assessed,
    price exposure, the weekly gate, geographic and proxy features, and the audit log.
    Publishes one table per evidence type plus ``audit.md``, and returns the summary with findings.
    """
    inputs = InputReader(spark, data_dir)
    locations = inputs.locations
    features = inputs.features
    recs_as_of = inputs.recommendations.filter(
        col("rec_timestamp") <= timestamp_literal(as_of)
    )
    recs_with_quarter = recs_as_of.withColumn(
        "quarter_start", quarter_start("rec_timestamp")
    )
    facts, served_recs = run_concurrently(
        spark,
        lambda: materialize(_recommended_facts(inputs, as_of)),
        lambda: materialize(
            deduplicate_recommendations(recs_with_quarter).select(
                "rec_id", "user_id", "score", *MODEL_QUARTER
            )
        ),
    )
    with Store(spark, out_dir).commit("bias-audit") as commit:
        evidence_tables = commit.write_all(
            reach=assessment.compute_quarterly_reach(served_recs, locations),
            outcomes=assessment.compute_quarterly_outcomes(facts),
            scoring=assessment.summarize_quarterly_scores(served_recs, locations),
            weeks=fairness.evaluate_deployed_weeks(
                inputs.models, fairness.compute_weekly_model_impact(facts), as_of
            ),
            features=geography.count_feature_usage(
                features.drop("feature_value").distinct(), served_recs, MODEL_QUARTER
            ),
            proxies=geography.detect_proxy_features(
                features, served_recs, locations, MODEL_QUARTER
            ),
            access=assessment.summarize_quarterly_access(inputs.audit_log),
        )
        summary = commit.write(
            "assessment", assessment.build_audit_summary(inputs.models, evidence_tables)
        )
        registered = summary.filter(isnotnull("version_string")).orderBy(*MODEL_QUARTER)
        unregistered = (
            summary.filter(isnull("version_string"))
            .groupBy("quarter_start")
            .agg(
                count("*").alias("n_models"),
                F.sum("n_recommendations").alias("n_recommendations"),
            )
            .orderBy("quarter_start")
        )
        commit.write_text(
            "audit.md",
            reports.render_audit_report(records(registered), records(unregistered)),
        )
        record_access(commit, JOIN_DEMOGRAPHIC, "user_location", "quarterly bias audit")
    return commit.store.read("assessment")
