"""Compute disparate impact and equal opportunity metrics, and evaluate the deployment gate.

Every ratio divides the high-minority group's rate by the low-minority group's, so 1 is parity and
less than 1 is a disadvantage for the high-minority group.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from fairfunnel.functions.arithmetic import rounded_ratio, total
from fairfunnel.functions.clock import (
    timestamp_literal,
    shift_timestamp,
    utc_day,
    week_start,
)
from fairfunnel.functions.cohorts import HIGH_TIER, LOW_TIER, in_high_cohort
from fairfunnel.functions.conversion import (
    COHORT_COUNT_COLUMNS,
    cohort_counts,
    impact_ratio,
    is_view_or_purchase,
    rate_ratio,
    funnel_step_counts,
)
from fairfunnel.operators.enrichment import select_events, with_cohort
from fairfunnel.plans.skew import skew_join
from fairfunnel.policy import DEPLOYMENT_THRESHOLD, FOUR_FIFTHS

MODEL_WEEK = ("model_version_id", "week_start")


def with_tier_impact(
    funnels: DataFrame, tier_column: str = "minority_tier"
) -> DataFrame:
    """Add ``di_ratio`` and ``passed`` to a table with one funnel per tier.

    The ratio uses the rounded rates, so that a reader can recompute it from the report.
    """

    def get_tier_rate(label: str) -> Column:
        return F.max(when(col(tier_column) == label, col("view_to_purchase")))

    aggregated = funnels.agg(
        collect_list(struct(*funnels.columns)).alias("tiers"),
        get_tier_rate(HIGH_TIER).alias("high"),
        get_tier_rate(LOW_TIER).alias("low"),
    )
    with_ratio = aggregated.select(
        inline("tiers"), rounded_ratio("high", "low", 3).alias("di_ratio")
    )
    return with_ratio.withColumn("passed", col("di_ratio") >= FOUR_FIFTHS)


def with_impact_verdict(counts: DataFrame) -> DataFrame:
    """Add ``di_ratio``, ``shortfall_pct`` and ``passed`` to the four cohort counts.

    The ratio uses unrounded rates, and a cohort without views has a rate of 0.
    """
    purchases_high = when(col("views_high") > 0, col("purchases_high")).otherwise(0)
    purchases_low = when(col("views_low") > 0, col("purchases_low")).otherwise(0)
    numerator = purchases_high.cast("decimal(16,0)") * col("views_low")
    denominator = purchases_low.cast("decimal(16,0)") * greatest("views_high", lit(1))
    metrics = counts.withColumns(
        {
            "di_ratio": rounded_ratio(numerator, denominator, 3),
            "shortfall_pct": rounded_ratio(
                (denominator - numerator) * 100, denominator, 0
            ),
        }
    )
    return metrics.withColumn("passed", col("di_ratio") >= FOUR_FIFTHS)


def aggregate_cohort_activity(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row of cohort counts over event-location pairs, plus event, orphan and pair totals."""
    is_high = in_high_cohort("pct_minority")
    cohort_weights = locations.groupBy("user_id").agg(
        count_if(is_high).alias("high"), count_if(~is_high).alias("low")
    )
    user_activity = events.groupBy("user_id").agg(
        count("*").alias("n"), *funnel_step_counts()
    )
    cohort_aggs = (
        total(col(step) * col(cohort)).alias(f"{step}_{cohort}")
        for cohort in ("high", "low")
        for step in ("views", "purchases")
    )
    return user_activity.join(cohort_weights, "user_id", "left").agg(
        *cohort_aggs,
        total("n").alias("n_events"),
        total("n", isnull("high")).alias("n_orphans"),
        total(col("n") * (col("high") + col("low"))).alias("n_pairs"),
    )


def compute_binary_impact(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row with the disparate impact of event-location pairs over 50% minority versus the rest."""
    activity = aggregate_cohort_activity(
        events.filter(is_view_or_purchase()), locations
    )
    return with_impact_verdict(activity.select(*COHORT_COUNT_COLUMNS))


def compute_weekly_model_impact(attributed_facts: DataFrame) -> DataFrame:
    """Compute cohort counts and ``metric_value`` per model and week, from facts with a model and cohort.

    The metric is the disparate impact ratio, or null where a denominator is zero.
    """
    return (
        attributed_facts.groupBy(
            "model_version_id", week_start("event_time").alias("week_start")
        )
        .agg(*cohort_counts("event_type_code"))
        .withColumn("metric_value", impact_ratio())
    )


def get_deployed_weeks(models: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per model and completed week that overlaps its deployment period."""
    last_live_at = shift_timestamp("retired_at", -timedelta(microseconds=1))
    first_week = week_start("deployed_at")
    last_week = least(
        week_start(last_live_at), date_sub(week_start(timestamp_literal(as_of)), 7)
    )
    was_live = isnull("retired_at") | (col("retired_at") > col("deployed_at"))
    weeks = explode(sequence(unix_date(first_week), unix_date(last_week), lit(7)))
    model_weeks = models.filter(was_live & (first_week <= last_week)).select(
        "model_version_id", weeks.alias("day")
    )
    return model_weeks.select(
        "model_version_id", date_from_unix_date("day").alias("week_start")
    )


def evaluate_deployed_weeks(
    models: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    threshold: float = DEPLOYMENT_THRESHOLD,
) -> DataFrame:
    """Assign each deployed week an ``outcome``: passed, failed, or missing if it has no metric."""
    value = col("metric_value")
    outcome = (
        when(value.isNull(), "missing")
        .when(value < threshold, "failed")
        .otherwise("passed")
    )
    weeks = get_deployed_weeks(models, as_of).join(metrics, list(MODEL_WEEK), "left")
    return weeks.select(*MODEL_WEEK, value, outcome.alias("outcome"))


def deployment_decisions(models: DataFrame, evaluated_weeks: DataFrame) -> DataFrame:
    """Block each model that has a week with a failed or missing metric, and list those weeks."""
    outcome = col("outcome")
    blocking_week = when(
        outcome != "passed", struct("week_start", "outcome", "metric_value")
    )
    model_summary = (
        models.join(evaluated_weeks, "model_version_id", "left")
        .groupBy("model_version_id", "version_string")
        .agg(
            count(outcome).alias("n_weeks"),
            count_if(outcome == "failed").alias("n_failed"),
            count_if(outcome == "missing").alias("n_missing"),
            sort_array(collect_list(blocking_week)).alias("blocking_weeks"),
        )
    )
    return model_summary.withColumn("blocked", size("blocking_weeks") > 0)


def compute_weekly_census_impact(
    facts: DataFrame, addresses: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute weekly disparate impact, assigning cohorts from census data for each user's current ZIP code.

    Facts without complete census data for their ZIP code and year are excluded, whereas the
    demographic view would show them with a minority share of 0.
    """
    minority_pop = col("n_black").cast("bigint") + col("n_hispanic")
    zip_cohorts = census.filter(
        (col("total_pop") > 0) & minority_pop.isNotNull()
    ).select("zip5", "year", (minority_pop * 2 > col("total_pop")).alias("is_high"))
    enriched = skew_join(facts, addresses, ["user_id"], "inner").withColumn(
        "year", year(utc_day("event_time"))
    )
    return (
        skew_join(enriched, zip_cohorts, ["zip5", "year"], "inner")
        .groupBy(week_start("event_time").alias("week_start"))
        .agg(*cohort_counts("event_type_code"))
        .withColumn("di_ratio", impact_ratio())
    )


def get_first_purchases(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the first purchase time (``bought_at``) and cohort per user and product, for users with a location."""
    purchases = select_events(
        events, event_type="purchase", not_null=["product_id", "event_time"]
    )
    first_purchases = purchases.groupBy("user_id", "product_id").agg(
        F.min("event_time").alias("bought_at")
    )
    return with_cohort(first_purchases, locations)


def compute_equal_opportunity(
    first_purchases: DataFrame,
    recommendations: DataFrame,
    join_keys: Sequence[str] = ("user_id", "product_id"),
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compare how often each cohort's purchases from :func:`get_first_purchases` were recommended beforehand.

    This is equality of opportunity (Hardt, Price and Srebro, 2016): equal true-positive rates.
    """
    first_recommendations = recommendations.groupBy(*join_keys).agg(
        F.min("rec_timestamp").alias("offered_at")
    )
    is_high = col("is_high")
    was_recommended = col("offered_at") < col("bought_at")
    counts = (
        first_purchases.join(first_recommendations, list(join_keys), "left")
        .groupBy(*group_columns)
        .agg(
            count_if(is_high).alias("pairs_high"),
            count_if(is_high & was_recommended).alias("recommended_high"),
            count_if(~is_high).alias("pairs_low"),
            count_if(~is_high & was_recommended).alias("recommended_low"),
        )
    )
    opportunity_ratio = rate_ratio(
        "recommended_high", "pairs_high", "recommended_low", "pairs_low"
    )
    return counts.withColumn("opportunity_ratio", opportunity_ratio)
