"""Combine the individual fairness metrics into a weekly scorecard and a quarterly audit report."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    size,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from fairfunnel.functions.arithmetic import ratio, total
from fairfunnel.functions.clock import quarter_start, utc_day, week_start
from fairfunnel.functions.conversion import (
    COHORT_COUNT_COLUMNS,
    cohort_counts,
    impact_ratio,
    is_view_or_purchase,
    rate_ratio,
)
from fairfunnel.functions.validation import holds
from fairfunnel.operators.enrichment import assign_user_cohorts, with_cohort
from fairfunnel.operators.exposure import (
    build_cohort_mean_aggs,
    compute_price_divergence,
)
from fairfunnel.operators.facts import (
    FACT_COLUMNS,
    extract_distinct_facts,
    first_deliveries,
    get_valid_deliveries,
)
from fairfunnel.operators.fairness import (
    MODEL_WEEK,
    get_deployed_weeks,
    compute_equal_opportunity,
    compute_weekly_model_impact,
)
from fairfunnel.operators.geography import ALLOWED
from fairfunnel.operators.governance import DEPLOY_MODEL, is_recommender_join
from fairfunnel.operators.provenance import attribute_events
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.quantiles import with_cumulative_counts
from fairfunnel.plans.ranking import latest_per_key
from fairfunnel.plans.skew import Step, skew_join
from fairfunnel.policy import DEPLOYMENT_THRESHOLD, FOUR_FIFTHS
from fairfunnel.sources.scratch import materialize

MODEL_QUARTER = ("model_version_id", "quarter_start")

# Cohort labels and metric types used in the ledger.
GROUP_A, GROUP_B = "minority>50", "minority<=50"
DISPARATE_IMPACT = "disparate_impact_v2p"
EXPOSURE_DIVERGENCE = "exposure_kl_div"
EXPOSURE_RATIO = "price_exposure_ratio"
EQUAL_OPPORTUNITY = "equal_opportunity"

# Inclusive lower and upper bounds for a metric to pass.
MIN_THRESHOLDS = {
    DISPARATE_IMPACT: DEPLOYMENT_THRESHOLD,
    EQUAL_OPPORTUNITY: DEPLOYMENT_THRESHOLD,
}
MAX_THRESHOLDS = {EXPOSURE_DIVERGENCE: 0.10, EXPOSURE_RATIO: 1.15}
METRIC_TYPES = (
    DISPARATE_IMPACT,
    EXPOSURE_RATIO,
    EXPOSURE_DIVERGENCE,
    EQUAL_OPPORTUNITY,
)

# If either cohort has fewer users, the audit still reports its ratios but flags them as a small sample.
MIN_COHORT_USERS = 30


def recommended_facts(
    events: DataFrame, recommendations: DataFrame, locations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return views and purchases attributed to a recommendation, with ``is_high`` and the model version.

    Only users with a known location are included. Most events are for products never recommended in
    their session. Duplicates of a fact share the same product and session, so those events can be
    filtered out before deduplicating and sorting by time.
    """
    deliveries = get_valid_deliveries(events.filter(is_view_or_purchase()), as_of)
    return with_cohort(
        get_attributed_facts(deliveries, recommendations, first_deliveries), locations
    )


def get_attributed_facts(
    events: DataFrame, recommendations: DataFrame, to_facts: Step = lambda df: df
) -> DataFrame:
    """Return the facts attributed to a recommendation, with its ``model_version_id``."""
    recommended_keys = recommendations.select(
        "product_id", lower("session_uuid").alias("session_uuid")
    ).distinct()
    facts = to_facts(
        skew_join(events, recommended_keys, recommended_keys.columns, "left_semi")
    ).select(*FACT_COLUMNS)
    attributed = attribute_events(
        materialize(facts), recommendations, "session_uuid"
    ).filter(isnotnull("rec_id"))
    return attributed.select(*FACT_COLUMNS, "model_version_id")


def with_census_cohort(
    facts: DataFrame, home_locations: DataFrame, census_profile: DataFrame
) -> DataFrame:
    """Add ``is_high`` from census data for the user's home ZIP code and event year; null if a percentage is missing."""
    zip_cohorts = census_profile.select(
        "zip5", "year", (col("pct_black") + col("pct_hispanic") > 50).alias("is_high")
    )
    facts_with_zip = skew_join(
        facts, home_locations.select("user_id", "zip5"), ["user_id"]
    )
    facts_with_year = facts_with_zip.withColumn("year", year(utc_day("event_time")))
    return skew_join(facts_with_year, zip_cohorts, ["zip5", "year"]).select(
        *facts.columns, "is_high"
    )


def compute_weekly_outcomes(facts: DataFrame) -> DataFrame:
    """Count views and purchases per model and week, overall and by cohort, and check the disparate impact ratio."""
    event_type = col("event_type_code")
    weekly_counts = facts.groupBy(
        "model_version_id", week_start("event_time").alias("week_start")
    ).agg(
        count_if(event_type == "view").alias("n_views"),
        count_if(event_type == "purchase").alias("n_purchases"),
        *cohort_counts("event_type_code"),
    )
    return weekly_counts.withColumns(
        {
            "di_ratio": impact_ratio(),
            "passed": holds(impact_ratio() >= DEPLOYMENT_THRESHOLD),
        }
    )


def get_purchase_facts(
    events: DataFrame, locations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all purchases by users with a known location, recommended or not, with ``is_high``."""
    return with_cohort(
        extract_distinct_facts(events.filter(col("event_type") == "purchase"), as_of),
        locations,
    )


def build_ledger_entries(metrics: DataFrame, metric_type: str) -> DataFrame:
    """Add ledger labels and check each ``metric_value`` against its threshold. ``passed`` is null for null values."""
    value = col("metric_value")
    threshold = {**MIN_THRESHOLDS, **MAX_THRESHOLDS}[metric_type]
    labels = {
        "metric_type": metric_type,
        "group_a": GROUP_A,
        "group_b": GROUP_B,
        "threshold": threshold,
    }
    labelled = metrics.withColumns({name: lit(label) for name, label in labels.items()})
    return labelled.withColumn(
        "passed",
        value >= threshold if metric_type in MIN_THRESHOLDS else value <= threshold,
    )


def _compute_viewed_price_ratio(
    facts: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    views = facts.filter(col("event_type_code") == "view")
    means = (
        views.withColumns({"n": lit(1), "amount": col("price_at_event")})
        .groupBy(*group_cols)
        .agg(*build_cohort_mean_aggs())
    )
    return means.select(
        *group_cols, ratio("mean_high", "mean_low").alias("exposure_ratio")
    )


def _compute_weekly_equal_opportunity(
    purchases: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compute each model's weekly equal opportunity over all purchases in sessions it served, recommended or not."""
    session_keys = ["user_id", "session_uuid"]
    normalized_recs = recommendations.withColumn("session_uuid", lower("session_uuid"))
    first_purchases = (
        purchases.groupBy(*session_keys, "product_id", "is_high")
        .agg(F.min("event_time").alias("bought_at"))
        .withColumn("week_start", week_start("bought_at"))
    )
    opportunities = skew_join(
        first_purchases,
        normalized_recs.select(*session_keys, "model_version_id").distinct(),
        session_keys,
        "inner",
    )
    return compute_equal_opportunity(
        opportunities,
        normalized_recs,
        [*session_keys, "product_id", "model_version_id"],
        MODEL_WEEK,
    )


def build_scorecard(
    facts: DataFrame, purchases: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Build ledger entries for all four metric types per model and week from materialized :func:`recommended_facts`."""
    weekly_facts = facts.withColumns(
        {"week_start": week_start("event_time"), "price": col("price_at_event")}
    )
    views = weekly_facts.filter((col("event_type_code") == "view") & (col("price") > 0))
    metrics_by_type = {
        DISPARATE_IMPACT: (compute_weekly_model_impact(weekly_facts), "metric_value"),
        EXPOSURE_DIVERGENCE: (
            compute_price_divergence(views, MODEL_WEEK),
            "kl_divergence",
        ),
        EXPOSURE_RATIO: (
            _compute_viewed_price_ratio(weekly_facts, MODEL_WEEK),
            "exposure_ratio",
        ),
        EQUAL_OPPORTUNITY: (
            _compute_weekly_equal_opportunity(purchases, recommendations),
            "opportunity_ratio",
        ),
    }
    return union_all(
        build_ledger_entries(
            df.select(*MODEL_WEEK, col(column).alias("metric_value")), metric_type
        )
        for metric_type, (df, column) in metrics_by_type.items()
    )


def get_gate_metrics(
    ledger: DataFrame, models: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest entry per metric type, or nulls, for each week a model was deployed or had attributed facts.

    Equal opportunity also covers unattributed purchases, so its entries do not imply that attributed facts exist.
    """
    weeks_with_facts = ledger.filter(col("metric_type") != EQUAL_OPPORTUNITY).select(
        *MODEL_WEEK
    )
    weeks = weeks_with_facts.unionByName(get_deployed_weeks(models, as_of)).distinct()
    metric_keys = [*MODEL_WEEK, "metric_type"]
    latest = latest_per_key(ledger, metric_keys, ["evaluated_at", "metric_id"])
    return weeks.withColumn("metric_type", explode(lit(list(METRIC_TYPES)))).join(
        latest, metric_keys, "left"
    )


def evaluate_weekly_gates(metrics: DataFrame) -> DataFrame:
    """Pivot the four metrics per model and week, listing the failed or missing ones in ``causes``.

    A failed or missing metric in any week marks the model as ``blocked`` in every week.
    """
    metric_type = col("metric_type")
    weekly_metrics = metrics.groupBy(*MODEL_WEEK).agg(
        *(
            F.max(when(metric_type == name, col("metric_value"))).alias(name)
            for name in METRIC_TYPES
        ),
        sort_array(collect_list(when(~holds(col("passed")), metric_type))).alias(
            "causes"
        ),
    )
    return weekly_metrics.withColumn(
        "blocked",
        bool_or(size("causes") > 0).over(Window.partitionBy("model_version_id")),
    )


def evaluate_model_gates(
    metrics: DataFrame, models: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each model's ``blocked`` status and its ``causes``, given the ``metrics`` from one nightly run.

    A cause is a metric that failed, or that is missing for a week in which the model was deployed.
    """
    required = get_deployed_weeks(models, as_of).withColumn(
        "metric_type", explode(lit(list(METRIC_TYPES)))
    )
    blocking_metrics = metrics.join(
        required, [*MODEL_WEEK, "metric_type"], "full"
    ).filter(~holds(col("passed")))
    cause = struct("week_start", "metric_type", "metric_value", "threshold")
    causes = blocking_metrics.groupBy("model_version_id").agg(
        sort_array(collect_list(cause)).alias("causes")
    )
    models_with_causes = models.select("model_version_id", "version_string").join(
        causes, "model_version_id", "full"
    )
    return models_with_causes.withColumns(
        {"blocked": isnotnull("causes"), "causes": coalesce("causes", array())}
    )


def compute_quarterly_outcomes(facts: DataFrame) -> DataFrame:
    """Compute cohort selection rates, the impact ratio and the price exposure ratio per model and quarter."""
    quarterly_facts = facts.withColumn("quarter_start", quarter_start("event_time"))
    counts = quarterly_facts.groupBy(*MODEL_QUARTER).agg(
        *cohort_counts("event_type_code")
    )
    return counts.join(
        _compute_viewed_price_ratio(quarterly_facts, MODEL_QUARTER),
        list(MODEL_QUARTER),
        "left",
    ).withColumns(
        {
            "selection_rate_high": ratio("purchases_high", "views_high"),
            "selection_rate_low": ratio("purchases_low", "views_low"),
            "impact_ratio": impact_ratio(),
        }
    )


def compute_quarterly_reach(
    recommendations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count recommendations and users per model and quarter, including unassessed users whose cohort is unknown."""
    user_counts = recommendations.groupBy(*MODEL_QUARTER, "user_id").agg(
        count("*").alias("n")
    )
    is_high = col("is_high")
    return (
        user_counts.join(assign_user_cohorts(locations), "user_id", "left")
        .groupBy(*MODEL_QUARTER)
        .agg(
            F.sum("n").alias("n_recommendations"),
            count_if(is_high).alias("users_high"),
            count_if(~is_high).alias("users_low"),
            count_if(is_high.isNull() & isnotnull("user_id")).alias("users_unknown"),
        )
    )


def summarize_quarterly_scores(
    recommendations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the ratio between the cohorts' rates of above-median scores per model and quarter."""
    is_high = col("is_high")
    score_counts = materialize(
        with_cohort(recommendations, locations)
        .filter(F.abs("score") < math.inf)
        .groupBy(*MODEL_QUARTER, col("score").cast("double").alias("score"))
        .agg(
            count("*").alias("n"),
            count_if(is_high).alias("high"),
            count_if(~is_high).alias("low"),
        )
    )
    is_above_median = (col("n_through") - col("n")) * 2 >= col("n_total")
    cohort_totals = (
        with_cumulative_counts(score_counts, MODEL_QUARTER, "score")
        .groupBy(*MODEL_QUARTER)
        .agg(
            *(total(cohort).alias(f"scored_{cohort}") for cohort in ("high", "low")),
            *(
                total(cohort, is_above_median).alias(f"above_{cohort}")
                for cohort in ("high", "low")
            ),
        )
    )
    scoring_rate_ratio = rate_ratio(
        "above_high", "scored_high", "above_low", "scored_low"
    )
    return cohort_totals.select(
        *MODEL_QUARTER, scoring_rate_ratio.alias("scoring_rate_ratio")
    )


def summarize_quarterly_access(audit_log: DataFrame) -> DataFrame:
    """Count each quarter's logged deployments (by ``version_string``) and the recommender's demographic joins."""
    is_deployment = col("action") == DEPLOY_MODEL
    return (
        audit_log.filter(is_deployment | is_recommender_join())
        .groupBy(
            quarter_start("ts").alias("quarter_start"),
            when(is_deployment, col("object_id")).alias("version_string"),
        )
        .agg(
            count_if(is_deployment).alias("n_deployments"),
            count_if(~is_deployment).alias("n_demographic_joins"),
        )
    )


def _build_findings_column() -> Column:
    finding_conditions = {
        "adverse_impact": col("impact_ratio") < FOUR_FIFTHS,
        "adverse_scoring": col("scoring_rate_ratio") < FOUR_FIFTHS,
        "dearer_exposure": col("exposure_ratio") > MAX_THRESHOLDS[EXPOSURE_RATIO],
        "demographic_access": (col("n_demographic_joins") > 0)
        & (col("n_recommendations") > 0),
        "failed_weeks": col("weeks_failed") > 0,
        "geographic_features": col("n_geographic_features") > 0,
        "proxy_features": col("n_proxy_features") > 0,
        "unmeasured_weeks": col("weeks_missing") > 0,
        "unregistered_model": isnull("version_string"),
    }
    return concat_ws(
        ",", *(when(condition, name) for name, condition in finding_conditions.items())
    )


def build_audit_summary(
    models: DataFrame, audit_tables: dict[str, DataFrame]
) -> DataFrame:
    """Build one row with ``findings`` per model and quarter in which it was deployed or served recommendations.

    A week belongs to the quarter of its Monday. Demographic joins are logged per service and not
    per model, so they count against every model that served in that quarter.
    """
    outcome = col("outcome")
    weeks = audit_tables["weeks"].withColumn(
        "quarter_start", trunc("week_start", "quarter")
    )
    metric_dfs = [
        audit_tables["outcomes"],
        audit_tables["scoring"],
        weeks.groupBy(*MODEL_QUARTER).agg(
            count("*").alias("weeks_live"),
            count_if(outcome == "failed").alias("weeks_failed"),
            count_if(outcome == "missing").alias("weeks_missing"),
        ),
        audit_tables["features"]
        .groupBy(*MODEL_QUARTER)
        .agg(count_if(col("verdict") != ALLOWED).alias("n_geographic_features")),
        audit_tables["proxies"]
        .groupBy(*MODEL_QUARTER)
        .agg(count_if("is_proxy").alias("n_proxy_features")),
    ]
    metrics = audit_tables["reach"]
    for metric_df in metric_dfs:
        metrics = metrics.join(metric_df, list(MODEL_QUARTER), "full")
    access = audit_tables["access"]
    demographic_joins = access.groupBy("quarter_start").agg(
        F.sum("n_demographic_joins").alias("n_demographic_joins")
    )
    summary = (
        metrics.join(
            models.select("model_version_id", "version_string"),
            "model_version_id",
            "left",
        )
        .join(
            access.drop("n_demographic_joins"),
            ["quarter_start", "version_string"],
            "left",
        )
        .join(demographic_joins, "quarter_start", "left")
    )
    count_cols = [
        name for name in summary.columns if name.startswith(("n_", "users_", "weeks_"))
    ]
    id_cols = [*MODEL_QUARTER, "version_string"]
    return summary.fillna(0, [*count_cols, *COHORT_COUNT_COLUMNS]).select(
        *id_cols,
        _build_findings_column().alias("findings"),
        (least("users_high", "users_low") < MIN_COHORT_USERS).alias("small_sample"),
        *summary.drop(*id_cols).columns,
    )
