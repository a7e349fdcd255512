"""Screen recommender features for geographic names and geographic proxies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    covar_pop,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
)

from fairfunnel.functions.formats import (
    PLAIN_NUMBER,
    is_banned_feature,
    is_geographic_feature,
    cast_if_matches,
)
from fairfunnel.functions.validation import holds
from fairfunnel.operators.provenance import get_latest_features
from fairfunnel.plans.skew import skew_join
from fairfunnel.policy import is_geographic_name

ALLOWED = "allowed"
PROXY_CORRELATION_THRESHOLD = 0.5


def classify_feature_name(name_col: str = "feature_name") -> Column:
    """Return ``blocked`` for a banned name, ``suspect`` for a spelling variant, and ``allowed`` otherwise."""
    verdict = when(is_banned_feature(name_col), "blocked")
    return verdict.when(is_geographic_feature(name_col), "suspect").otherwise(ALLOWED)


def drop_geographic_columns(feature_table: DataFrame) -> DataFrame:
    """Drop columns with geographic names from a wide table with one column per feature."""
    return feature_table.drop(*filter(is_geographic_name, feature_table.columns))


def count_feature_usage(
    snapshots: DataFrame,
    recommendations: DataFrame,
    group_cols: Sequence[str] = ("model_version_id",),
) -> DataFrame:
    """Count how often each model received each feature, and classify the feature name as ``verdict``.

    Both inputs must already be deduplicated.
    """
    snapshot_counts = snapshots.groupBy("rec_id", "feature_name").agg(
        count("*").alias("n")
    )
    return (
        skew_join(
            snapshot_counts,
            recommendations.select("rec_id", *group_cols),
            ["rec_id"],
            "inner",
        )
        .groupBy(*group_cols, "feature_name")
        .agg(F.sum("n").alias("n_snapshots"), count("*").alias("n_recs"))
        .withColumn("verdict", classify_feature_name())
    )


def with_model_blocked(usage: DataFrame) -> DataFrame:
    """Flag all :func:`count_feature_usage` rows of models that received any geographic feature."""
    is_blocked = bool_or(col("verdict") != ALLOWED).alias("model_blocked")
    return skew_join(
        usage, usage.groupBy("model_version_id").agg(is_blocked), ["model_version_id"]
    )


def detect_proxy_features(
    features: DataFrame,
    recommendations: DataFrame,
    locations: DataFrame,
    group_cols: Sequence[str] = ("model_version_id",),
) -> DataFrame:
    """Correlate each allowed numeric feature with the minority share of the user's area.

    A strongly correlated feature (``is_proxy``) lets a model discriminate without explicit
    location data. ``recommendations`` must already be deduplicated.
    """
    allowed_features = get_latest_features(
        features.filter(~is_geographic_feature("feature_name"))
    )
    value = cast_if_matches("feature_value", PLAIN_NUMBER, "double").alias("value")
    numeric_features = allowed_features.select("rec_id", "feature_name", value).filter(
        isnotnull("value")
    )
    shares = (
        locations.groupBy("user_id")
        .agg(F.max("pct_minority").cast("double").alias("share"))
        .dropna()
    )
    recs_with_share = skew_join(
        recommendations.select("rec_id", "user_id", *group_cols),
        shares,
        ["user_id"],
        "inner",
    )
    both_vary = (F.min("value") < F.max("value")) & (F.min("share") < F.max("share"))
    stddev_product = stddev_pop("value") * stddev_pop("share")
    correlation = when(
        both_vary, try_divide(covar_pop("value", "share"), stddev_product)
    )
    # Round so that floating-point error from summation order cannot flip a result at the threshold.
    abs_correlation = F.round(F.abs("correlation"), 12)
    return (
        skew_join(numeric_features, recs_with_share, ["rec_id"], "inner")
        .groupBy(*group_cols, "feature_name")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
        .withColumn("is_proxy", holds(abs_correlation >= PROXY_CORRELATION_THRESHOLD))
    )
