"""Link served recommendations to their input features and the resulting user events.

The logs are delivered at least once, and rows that share an id are duplicates. Functions that return
one row per recommendation expect their input to come from :func:`deduplicate_recommendations`.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
)

from fairfunnel.functions.clock import timestamp_literal, seconds_between
from fairfunnel.functions.formats import (
    UUID,
    is_banned_feature,
    matches_fully,
    session_key,
)
from fairfunnel.functions.validation import all_not_null, holds, rejection_reasons
from fairfunnel.plans.ranking import latest_per_key
from fairfunnel.plans.skew import skew_join
from fairfunnel.plans.timeline import as_of_join
from fairfunnel.policy import MAX_RANK
from fairfunnel.sources.scratch import materialize

# Composite key that identifies a recommendation list.
LIST_KEY = ("rec_timestamp", "user_id", "session_uuid", "model_version_id")

# Join key for attributing an event to a recommendation.
_ATTRIBUTION_KEY = ("user_id", "product_id", "_session")


def deduplicate_recommendations(recommendations: DataFrame) -> DataFrame:
    """Deduplicate the log by ``rec_id``. The result is partitioned by that key, ready for joins on it."""
    return recommendations.dropDuplicates(["rec_id"])


def attribute_events(
    events: DataFrame, recommendations: DataFrame, session_col: str = "user_session"
) -> DataFrame:
    """Attribute each event to the latest recommendation with the same product, user and session.

    The recommendation must be at or before the event, and ties go to the highest ``rec_id``. Every event is kept once.
    """
    recs = recommendations.withColumn("_session", session_key("session_uuid"))
    matched = as_of_join(
        events.withColumn("_session", session_key(session_col)),
        recs.select(
            *_ATTRIBUTION_KEY, "rec_timestamp", "rec_id", "model_version_id", "rank"
        ),
        _ATTRIBUTION_KEY,
        "event_time",
        "rec_timestamp",
        precedence=["rec_id"],
    )
    lag = seconds_between("rec_timestamp", "event_time").alias("lag_seconds")
    return matched.select(*events.columns, "rec_id", "model_version_id", "rank", lag)


def with_viewed(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``viewed``: whether the user viewed the product in the same session, at or after the recommendation."""
    recs = recommendations.withColumn("_session", session_key("session_uuid"))
    last_views = (
        events.filter(col("event_type") == "view")
        .withColumn("_session", session_key("user_session"))
        .groupBy(*_ATTRIBUTION_KEY)
        .agg(F.max("event_time").alias("_last_view"))
    )
    viewed = holds(col("_last_view") >= col("rec_timestamp")).alias("viewed")
    return skew_join(recs, last_views, _ATTRIBUTION_KEY).select(
        *recommendations.columns, viewed
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return the latest snapshot for each recommendation and feature name."""
    return latest_per_key(features, ["rec_id", "feature_name"], ["snapshot_id"])


def with_provenance(
    recommendations: DataFrame, features: DataFrame, models: DataFrame
) -> DataFrame:
    """Add each recommendation's model version and its input features, sorted by name."""
    sorted_features = sort_array(collect_list(struct("feature_name", "feature_value")))
    rec_features = (
        get_latest_features(features)
        .groupBy("rec_id")
        .agg(sorted_features.alias("_features"))
    )
    served_at = col("rec_timestamp")
    was_live = holds(col("deployed_at") <= served_at) & ~holds(
        col("retired_at") <= served_at
    )
    return skew_join(
        recommendations.join(rec_features, "rec_id", "left"),
        models,
        ["model_version_id"],
    ).select(
        *recommendations.columns,
        "version_string",
        was_live.alias("model_was_live"),
        coalesce("_features.feature_name", array()).alias("feature_names"),
        coalesce("_features.feature_value", array()).alias("feature_values"),
    )


def list_id() -> Column:
    """Build a non-null struct that identifies a recommendation list. Null fields compare as equal."""
    return struct(
        *(
            lower(name).alias(name) if name == "session_uuid" else name
            for name in LIST_KEY
        )
    )


def get_list_members(recommendations: DataFrame) -> DataFrame:
    """Normalize the session id and return the recommendations with a non-null user, session and rank."""
    normalized = recommendations.withColumn("session_uuid", session_key("session_uuid"))
    return normalized.filter(all_not_null("user_id", "session_uuid", "rank"))


def find_outranking_products(
    recommendations: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the products ranked above each viewed recommendation, and how many of them were skipped.

    Only the items above a list's lowest-ranked viewed item are collected, so no intermediate array
    is longer than one that an output row needs anyway.
    """
    item_cols = ("rank", "rec_id", "product_id", "viewed")
    items = materialize(
        with_viewed(get_list_members(recommendations), events).select(
            *LIST_KEY, *item_cols
        )
    )
    viewed = items.filter(col("viewed"))
    max_viewed_ranks = viewed.groupBy(*LIST_KEY).agg(F.max("rank").alias("_depth"))
    list_prefixes = (
        skew_join(items, max_viewed_ranks, LIST_KEY, "inner")
        .filter(col("rank") < col("_depth"))
        .groupBy(*LIST_KEY)
        .agg(sort_array(collect_list(struct(*item_cols))).alias("_head"))
    )
    items_above = F.filter(
        coalesce("_head", array()), lambda item: item["rank"] < col("rank")
    )
    joined = skew_join(viewed, list_prefixes, LIST_KEY).withColumn(
        "_above", items_above
    )
    return joined.select(
        "rec_id",
        "product_id",
        "rank",
        col("_above.product_id").alias("products_above"),
        size(array_remove("_above.viewed", True)).cast("bigint").alias("n_skipped"),
    )


def screen_recommendations(
    recommendations: DataFrame, parents: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Validate recommendations for the provenance table and add their rejection ``reasons``.

    ``parents`` maps each foreign key column (model, product, session and user) to its distinct known values.
    """
    joined = recommendations
    for key, parent in parents.items():
        joined = skew_join(
            joined, parent.select(key, lit(True).alias(f"_known_{key}")), [key]
        )
    constraints = {
        "bad_rank": col("rank").between(1, MAX_RANK),
        "bad_session": matches_fully("session_uuid", UUID),
        "future_time": col("rec_timestamp") <= timestamp_literal(as_of),
        "missing_user": isnotnull("user_id"),
        "unknown_model": col("_known_model_version_id"),
        "unknown_product": col("_known_product_id"),
        "unknown_session": col("_known_session_uuid")
        | ~holds(matches_fully("session_uuid", UUID)),
        "unknown_user": col("_known_user_id") | isnull("user_id"),
    }
    return joined.select(
        *recommendations.columns, rejection_reasons(constraints).alias("reasons")
    )


def screen_snapshots(
    features: DataFrame, loaded_recommendations: DataFrame
) -> DataFrame:
    """Add rejection ``reasons`` for feature snapshots that are geographic or have no loaded recommendation."""
    loaded = loaded_recommendations.select("rec_id", lit(True).alias("_loaded"))
    constraints = {
        "geographic": ~is_banned_feature("feature_name"),
        "no_recommendation": col("_loaded"),
    }
    reasons = rejection_reasons(constraints).alias("reasons")
    return skew_join(features, loaded, ["rec_id"]).select(*features.columns, reasons)


def summarize_load_outcomes(
    screened_recs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the load status and feature counts of each screened recommendation.

    ``snapshots`` contains both the loaded feature snapshots and those rejected as geographic.
    """
    is_geographic = is_banned_feature("feature_name")
    counts = snapshots.groupBy("rec_id").agg(
        count_if(~is_geographic).alias("n_features_loaded"),
        count_if(is_geographic).alias("n_geo_features"),
    )
    outcomes = screened_recs.select(
        "rec_id", (col("reasons") == "").alias("loaded"), "reasons"
    )
    return outcomes.join(counts, "rec_id", "left").fillna(
        0, ["n_features_loaded", "n_geo_features"]
    )
