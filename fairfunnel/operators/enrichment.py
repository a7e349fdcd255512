"""Join events to the location overlay and to the enrichment feeds.

The overlay has no unique key. Exploratory metrics fan out each event to one *pair* per location row
of its user; audits assign each user exactly one *cohort*. In both cases, users without a location
are excluded rather than imputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from fairfunnel.functions.arithmetic import total
from fairfunnel.functions.cohorts import (
    TIERS,
    in_high_cohort,
    minority_tier,
    tier_index,
)
from fairfunnel.functions.conversion import funnel_step_counts
from fairfunnel.functions.formats import normalize_zip5
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.skew import skew_join


def get_distinct_users(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values across all tables."""
    users = union_all(table.select("user_id") for table in tables)
    return users.filter(isnotnull("user_id")).distinct()


def join_locations(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each event to every location row of its user, adding the tier, tier index and cohort."""
    labelled = locations.select(
        "user_id",
        "zip",
        "pct_minority",
        minority_tier("pct_minority").alias("minority_tier"),
        tier_index("pct_minority").alias("tier_index"),
        when(in_high_cohort("pct_minority"), "high").otherwise("low").alias("cohort"),
    )
    return skew_join(events, labelled, ["user_id"], "inner")


def compute_tier_weights(locations: DataFrame) -> DataFrame:
    """Count each user's location rows, with one column per tier.

    Aggregations over event-location pairs can multiply by these weights to avoid the join fan-out.
    """
    tier = minority_tier("pct_minority")
    return locations.groupBy("user_id").agg(
        *(count_if(tier == label).alias(label) for label in TIERS)
    )


def assign_user_cohorts(locations: DataFrame) -> DataFrame:
    """Return one row per user, with ``is_high`` set if any of their areas is over 50% minority."""
    user_locations = locations.filter(isnotnull("user_id"))
    return user_locations.groupBy("user_id").agg(
        bool_or(in_high_cohort("pct_minority")).alias("is_high")
    )


def with_cohort(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``is_high`` cohort flag, dropping rows whose user has no location."""
    return skew_join(df, assign_user_cohorts(locations), ["user_id"], "inner")


def flag_orphans(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every event once, with ``is_orphan`` set if its user has no location."""
    located_users = get_distinct_users(locations).withColumn("_located", lit(True))
    flagged = skew_join(events, located_users, ["user_id"])
    return flagged.select(*events.columns, isnull("_located").alias("is_orphan"))


def find_orphan_events(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the events whose user is unknown or has no location."""
    return skew_join(events, get_distinct_users(locations), ["user_id"], "left_anti")


def select_events(
    events: DataFrame,
    *,
    event_type: str | None = None,
    tier: str | None = None,
    not_null: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Filter events by type, tier (requires joined locations) and non-null columns, then select ``columns``."""
    for name, value in (("event_type", event_type), ("minority_tier", tier)):
        if value is not None:
            events = events.filter(col(name) == value)
    for name in not_null:
        events = events.filter(isnotnull(name))
    return events.select(*columns)


def get_overlay_addresses(locations: DataFrame) -> DataFrame:
    """Return each user's lowest valid ``zip5`` in the overlay."""
    return (
        locations.groupBy("user_id")
        .agg(F.min(normalize_zip5("zip")).alias("zip5"))
        .dropna()
    )


def get_primary_counties(crosswalk: DataFrame) -> DataFrame:
    """Map each ``zip`` to the county (``geoid``) with the highest residential ratio."""
    sort_key = struct(isnull("res_ratio"), -col("res_ratio"), "geoid")
    valid_mappings = crosswalk.dropna(subset=["zip", "geoid"])
    return valid_mappings.groupBy("zip").agg(min_by("geoid", sort_key).alias("geoid"))


def aggregate_county_activity(
    crosswalk: DataFrame, complaints: DataFrame, locations: DataFrame, events: DataFrame
) -> DataFrame:
    """Count users, views, purchases and consumer complaints per county.

    Complaints are deduplicated by id within each county, since they can repeat across pages.
    """
    counties = get_primary_counties(crosswalk)
    addresses = get_overlay_addresses(locations).withColumnRenamed("zip5", "zip")
    zip_activity = (
        addresses.join(
            events.groupBy("user_id").agg(*funnel_step_counts()), "user_id", "left"
        )
        .groupBy("zip")
        .agg(
            count("*").alias("n_users"),
            F.sum("views").alias("views"),
            F.sum("purchases").alias("purchases"),
        )
    )
    county_activity = (
        counties.join(zip_activity, "zip", "left")
        .groupBy("geoid")
        .agg(
            count("*").alias("n_zips"),
            *(total(name).alias(name) for name in ("n_users", "views", "purchases")),
        )
    )
    complaint_zips = complaints.select("complaint_id", col("zip_code").alias("zip"))
    complaint_counts = (
        skew_join(complaint_zips, counties, ["zip"], "inner")
        .groupBy("geoid")
        .agg(count_distinct("complaint_id").alias("n_complaints"))
    )
    return county_activity.join(complaint_counts, "geoid", "left").fillna(
        {"n_complaints": 0}
    )
