"""Conversion funnel metrics: overall and by tier, user, session, ZIP code, day and category.

Unless noted otherwise, conversion rates are ratios of raw event counts. They ignore event order
and sessions, so a rate can exceed 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from fairfunnel.functions.arithmetic import ratio, rounded_ratio, total
from fairfunnel.functions.clock import utc_day
from fairfunnel.functions.cohorts import TIERS
from fairfunnel.functions.conversion import FUNNEL_STEPS, funnel_step_counts
from fairfunnel.functions.formats import category_ancestor_paths, category_or_unmapped
from fairfunnel.functions.validation import all_not_null
from fairfunnel.operators.duplicates import repeats, starts_burst
from fairfunnel.operators.enrichment import compute_tier_weights
from fairfunnel.plans.skew import skew_join, route_by_skew
from fairfunnel.plans.timeline import as_of_join

ALL_CATEGORIES = "(all)"


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add the three conversion rates between views, carts and purchases, rounded to four decimals."""
    return counts.withColumns(
        {
            "view_to_cart": rounded_ratio("carts", "views", 4),
            "cart_to_purchase": rounded_ratio("purchases", "carts", 4),
            "view_to_purchase": rounded_ratio("purchases", "views", 4),
        }
    )


def compute_overall_funnel(events: DataFrame) -> DataFrame:
    """Return a single row of funnel counts and conversion rates across all events."""
    return with_conversion_rates(events.agg(*funnel_step_counts()))


def tier_funnels(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute funnel counts and rates per observed ``minority_tier``, counting event-location pairs."""
    counts = (
        events.groupBy("user_id")
        .agg(*funnel_step_counts())
        .join(compute_tier_weights(locations), "user_id")
        .unpivot(list(FUNNEL_STEPS), list(TIERS), "minority_tier", "weight")
        .filter(col("weight") > 0)
        .groupBy("minority_tier")
        .agg(*(F.sum(col(step) * col("weight")).alias(step) for step in FUNNEL_STEPS))
    )
    return with_conversion_rates(counts)


def compute_user_funnels(facts: DataFrame) -> DataFrame:
    """Compute ``n_views``, ``n_carts`` and ``n_purchases`` for each user in the fact table."""
    counts = facts.groupBy("user_id").agg(*funnel_step_counts("event_type_code"))
    return counts.withColumnsRenamed({step: f"n_{step}" for step in FUNNEL_STEPS})


def compute_session_funnels(events: DataFrame) -> DataFrame:
    """Return each session's first view, cart and purchase timestamps and the furthest ``stage`` reached.

    A step counts only if it occurs at or after the previous step.
    """
    event_type = col("event_type")
    event_time = col("event_time")
    first_view = F.min(when(event_type == "view", event_time))
    base_aggs = [
        first_view.alias("viewed_at"),
        (count_if(event_type == "remove_from_cart") > 0).alias("removed"),
    ]

    def first_step_time(step: str, start_col: str) -> Column:
        return F.min(
            when((event_type == step) & (event_time >= col(start_col)), event_time)
        )

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        session_window = Window.partitionBy("user_session")
        viewed = df.withColumn("_viewed", first_view.over(session_window))
        carted = viewed.withColumn(
            "carted_at", first_step_time("cart", "_viewed").over(session_window)
        )
        purchased_at = first_step_time("purchase", "carted_at").alias("purchased_at")
        return carted.groupBy("user_session", "carted_at").agg(*base_aggs, purchased_at)

    def aggregate_with_joins(df: DataFrame, _: int) -> DataFrame:
        sessions = df.groupBy("user_session").agg(*base_aggs)
        for step, start_col, out_col in (
            ("cart", "viewed_at", "carted_at"),
            ("purchase", "carted_at", "purchased_at"),
        ):
            candidates = skew_join(
                df.filter(event_type == step), sessions, ["user_session"], "inner"
            )
            step_times = candidates.groupBy("user_session").agg(
                first_step_time(step, start_col).alias(out_col)
            )
            sessions = sessions.join(step_times, "user_session", "left")
        return sessions

    valid_events = events.filter(
        event_time.isNotNull() & (col("user_session") != "")
    ).select(lower("user_session").alias("user_session"), event_type, event_time)
    stage = (
        when(isnotnull("purchased_at"), "purchase")
        .when(isnotnull("carted_at"), "cart")
        .when(isnotnull("viewed_at"), "view")
        .otherwise("none")
    )
    return route_by_skew(
        valid_events,
        ["user_session"],
        ordinary=aggregate_with_window,
        hot=aggregate_with_joins,
    ).select(
        "user_session",
        "viewed_at",
        "carted_at",
        "purchased_at",
        stage.alias("stage"),
        "removed",
    )


def measure_duplicate_inflation(events: DataFrame) -> DataFrame:
    """Compute the funnel on raw events, after removing exact duplicates, and after also debouncing."""
    event_type = col("event_type")
    is_original = ~col("is_copy")
    filters = {
        "raw": lit(True),
        "deduplicated": is_original,
        "debounced": is_original & starts_burst(col("gap_seconds")),
    }

    def count_steps(stage: str) -> Column:
        counts = (
            count_if(filters[stage] & (event_type == step)).alias(name)
            for name, step in FUNNEL_STEPS.items()
        )
        return struct(lit(stage).alias("stage"), *counts)

    stages = repeats(events.filter(event_type.isin(*FUNNEL_STEPS.values()))).agg(
        array(*map(count_steps, filters)).alias("stages")
    )
    return stages.select(inline("stages")).withColumns(
        {
            "view_to_cart": ratio("carts", "views"),
            "view_to_purchase": ratio("purchases", "views"),
        }
    )


def compute_zip_funnels(events: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute funnel counts per ZIP code, using the user's address as of each event.

    ``addresses`` has columns ``user_id, changed_at, change_id, zip5``. ``n_moved_since`` counts
    events whose ZIP code differs from the user's current one.
    """
    valid_events = events.filter(all_not_null("user_id", "event_time")).select(
        "user_id", "event_time", "event_type"
    )
    enriched = as_of_join(
        valid_events,
        addresses,
        ["user_id"],
        "event_time",
        "changed_at",
        precedence=["change_id"],
    )
    user_zip_counts = (
        enriched.filter(isnotnull("zip5"))
        .groupBy("user_id", "zip5")
        .agg(count("*").alias("n_events"), *funnel_step_counts())
    )
    current_addresses = addresses.groupBy("user_id").agg(
        max_by("zip5", struct("changed_at", "change_id")).alias("zip5_today")
    )
    return (
        user_zip_counts.join(current_addresses, "user_id")
        .groupBy("zip5")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("*").alias("n_users"),
            *(F.sum(step).alias(step) for step in FUNNEL_STEPS),
            total("n_events", col("zip5") != col("zip5_today")).alias("n_moved_since"),
        )
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count events per UTC ``day``, filling gaps between the first and last day with zeros."""
    counts = (
        events.filter(isnotnull("event_time"))
        .groupBy(utc_day("event_time").alias("day"))
        .agg(count("*").alias("n_events"))
    )
    # The unpartitioned window is safe: its input is one row per day, regardless of event volume.
    epoch_day = unix_date("day")
    fill_until = coalesce(lead(epoch_day).over(Window.orderBy("day")) - 1, epoch_day)
    date_spine = counts.withColumn("until", fill_until).withColumn(
        "number", explode(sequence(epoch_day, "until"))
    )
    n_events = when(col("number") == epoch_day, col("n_events")).otherwise(0)
    return date_spine.select(
        date_from_unix_date("number").alias("day"), n_events.alias("n_events")
    )


def compute_category_revenue(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up purchases and revenue to every node of the category tree, with the grand total at level 0."""
    sum_aggs = [F.sum(name).alias(name) for name in ("n_purchases", "revenue")]
    leaf_totals = (
        facts.filter(col("event_type_code") == "purchase")
        .groupBy("product_id")
        .agg(count("*").alias("n_purchases"), F.sum("price_at_event").alias("revenue"))
        .join(catalogue, "product_id", "left")
        .groupBy(category_or_unmapped("category_code").alias("leaf"))
        .agg(*sum_aggs)
    )
    nodes = posexplode(array_prepend(category_ancestor_paths("leaf"), ALL_CATEGORIES))
    return (
        leaf_totals.select("*", nodes.alias("level", "category_path"))
        .groupBy("category_path", "level")
        .agg(*sum_aggs)
        .withColumn("revenue", col("revenue").cast("decimal(28,2)"))
    )
