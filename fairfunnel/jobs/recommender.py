"""Recommender audit jobs: provenance, geographic feature screening, prediction replay and retraining."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fairfunnel.functions.arithmetic import logistic
from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.formats import is_geographic_feature
from fairfunnel.operators import geography, leakage, provenance, reranking, scoring
from fairfunnel.operators.enrichment import with_cohort
from fairfunnel.operators.governance import JOIN_DEMOGRAPHIC
from fairfunnel.operators.provenance import deduplicate_recommendations
from fairfunnel.policy import AS_OF
from fairfunnel.schemas import ACTION_COLUMNS
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import Store
from fairfunnel.warehouse.audit_trail import record_access
from fairfunnel.warehouse.provenance_tables import load_logs

MODEL_TERMS = "model_terms"
MODEL_FEATURES = "model_features"

# Recommendations within this window before a run are held out for scoring; older ones form the training set.
HOLDOUT = timedelta(weeks=2)


def attribute_events_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each event to a recommendation and its model version.

    An event matches the latest recommendation for the same user, session and product at or before the
    event time. Every event is returned once, with null attribution columns if there is no match.
    """
    inputs = InputReader(spark, data_dir)
    return provenance.attribute_events(
        inputs.events.select(*ACTION_COLUMNS), inputs.recommendations
    )


def recommendation_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with its model version and exact input features.

    This lets an auditor explain an individual prediction. Features are returned as parallel arrays sorted
    by name, and ``model_was_live`` is false if the version served outside its deployment window.
    """
    inputs = InputReader(spark, data_dir)
    columns = (
        "rec_id",
        "user_id",
        "product_id",
        "rec_timestamp",
        "rank",
        "score",
        "model_version_id",
    )
    recs_df = deduplicate_recommendations(inputs.recommendations).select(*columns)
    return provenance.with_provenance(recs_df, inputs.features, inputs.models)


def ranked_above_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products ranked above each recommendation that the user subsequently viewed.

    ``products_above`` holds the higher-ranked products in the same list. ``n_skipped`` counts those the
    user skipped, which is evidence of a ranking error.
    """
    inputs = InputReader(spark, data_dir)
    return provenance.find_outranking_products(
        deduplicate_recommendations(inputs.recommendations), inputs.events
    )


def geo_proxy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect allowed features that act as proxies for an area's minority share.

    A name-based denylist misses other features that carry the same information. Per model version, each numeric
    feature is correlated with the user's area minority share; ``is_proxy`` is true when ``abs(corr) >= 0.5``.
    """
    inputs = InputReader(spark, data_dir)
    return geography.detect_proxy_features(
        inputs.features,
        deduplicate_recommendations(inputs.recommendations),
        inputs.locations,
    )


def screen_geo_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove geographic features from the feature store, and block the models that received them.

    Publishes the cleaned feature store and the removed snapshots. When run from the command line, the
    job fails if any model is blocked.
    """
    inputs = InputReader(spark, data_dir)
    classification = geography.classify_feature_name()
    rejection_reasons = when(
        is_geographic_feature("feature_name"), classification
    ).otherwise("")
    recs_df = deduplicate_recommendations(inputs.recommendations)
    with Store(spark, out_dir).commit("feature-screen") as commit:
        snapshots_df = inputs.features.distinct().withColumn(
            "reasons", rejection_reasons
        )
        commit.sift(snapshots_df, "feature_store", "removed_snapshots")
        all_snapshots_df = commit.read("feature_store").unionByName(
            commit.read("removed_snapshots").drop("reasons")
        )
        commit.write(
            "feature_usage", geography.count_feature_usage(all_snapshots_df, recs_df)
        )
    return geography.with_model_blocked(commit.store.read("feature_usage"))


def recommendation_log_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Load the raw recommender logs into the provenance tables, deduplicated by id.

    Quarantines recommendations that are invalid or have no parent row in the warehouse, and snapshots that are
    geographic or have no loaded recommendation. Every load revalidates them. Models that received geographic
    features are published as deployment blockers. Returns the load status of each recommendation.
    """
    return load_logs(InputReader(spark, data_dir), Store(spark, out_dir), as_of)


def replay_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weights: str | None = None
) -> DataFrame:
    """Replay past predictions from their logged features, and compare scores and ranks with those served.

    Model terms are read from the Parquet path ``weights`` if given, otherwise from ``model_weights``; unregistered
    versions are ignored. The offsets in ``exploration_log`` are added back, and scores are compared with a
    tolerance of 0.0001. Publishes the replayed recommendations and a fidelity summary per model.
    """
    inputs = InputReader(spark, data_dir)
    saved_terms_df = scoring.weights_to_terms(
        spark.read.parquet(weights) if weights else inputs.or_empty("model_weights")
    )
    terms_df = saved_terms_df.join(inputs.models, "model_version_id", "left_semi")
    exploration_df = deduplicate_recommendations(inputs.or_empty("exploration_log"))
    recs_df = materialize(
        deduplicate_recommendations(inputs.recommendations).join(
            exploration_df, "rec_id", "left"
        )
    )
    encoded_df = scoring.encode(inputs.features, recs_df, "model_version_id")
    with Store(spark, out_dir).commit("replay") as commit:
        replayed_df = commit.write(
            "replayed_recommendations", scoring.replay(recs_df, encoded_df, terms_df)
        )
        commit.write("replay_fidelity", scoring.summarise_replay_fidelity(replayed_df))
    return commit.store.read("replayed_recommendations")


def score_gap_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the model score gap between cohorts into per-feature contributions.

    Returns each cohort's mean log-odds contribution per model version and feature with a saved weight. Start
    with the feature that has the largest ``gap`` when investigating a disparity.
    """
    inputs = InputReader(spark, data_dir)
    recs_df = deduplicate_recommendations(inputs.recommendations).select(
        "rec_id", "user_id", "model_version_id"
    )
    cohort_recs_df = materialize(with_cohort(recs_df, inputs.locations))
    encoded_df = scoring.encode(inputs.features, cohort_recs_df, "model_version_id")
    return scoring.compute_gap_by_feature(
        cohort_recs_df, encoded_df, scoring.weights_to_terms(inputs["model_weights"])
    )


def joint_geo_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect allowed features, numeric or text, that jointly leak a user's cohort.

    Each model's features are ordered by incremental information gain about the cohort, starting with the most
    informative pair. The features up to the first ``position`` where ``leaks`` is true jointly bypass the ban on
    geographic features, even if each has an ``entropy_alone`` as high as the ``base_entropy``.
    """
    inputs = InputReader(spark, data_dir)
    profiles_df = leakage.build_feature_profiles(
        deduplicate_recommendations(inputs.recommendations),
        inputs.features,
        inputs.locations,
    )
    return leakage.build_leakage_report(profiles_df)


def fair_rerank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rerank the logged recommendation lists for fair price exposure per model, and report the score loss.

    Only the high cohort's lists are reranked, and only enough to reduce their attention-weighted mean price to
    1.15 times the low cohort's. This estimates the cost of fairness for auditing only: the recommender itself
    must never have access to cohorts, so the demographic join is recorded in the audit log.
    """
    inputs = InputReader(spark, data_dir)
    offers_df = reranking.build_ranked_offers(
        deduplicate_recommendations(inputs.recommendations),
        inputs.locations,
        inputs.catalogue,
    )
    with Store(spark, out_dir).commit("fair-rerank") as commit:
        commit.write(
            "fair_ranks", reranking.rerank_for_fairness(offers_df), restricted=True
        )
        record_access(
            commit,
            JOIN_DEMOGRAPHIC,
            "user_location",
            "re-ranking for fair price exposure",
        )
    return commit.store.read("fair_ranks")


def retrain_without_geo_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Retrain the relevance model without geographic features, and score the last two weeks as a holdout set.

    The model is published to ``model_terms``, with its feature names in ``model_features``, and then reloaded
    for scoring. Returns the true label and predicted probability of each holdout recommendation.
    """
    inputs = InputReader(spark, data_dir)
    allowed_features_df = inputs.features.filter(~is_geographic_feature("feature_name"))
    recs_df = provenance.with_viewed(
        deduplicate_recommendations(inputs.recommendations), inputs.events
    ).withColumn("held_out", col("rec_timestamp") >= timestamp_literal(as_of - HOLDOUT))
    labelled_df = materialize(recs_df.select("rec_id", "held_out", "viewed"))
    is_holdout = col("held_out")
    encoded_df = scoring.encode(
        allowed_features_df, labelled_df, "held_out", scoring.LENIENT_NUMBER_PATTERN
    )
    terms_df = scoring.fit_relevance_model(
        labelled_df.filter(~is_holdout), encoded_df.filter(~is_holdout)
    )
    scoring.require_no_geographic_features(terms_df)
    with Store(spark, out_dir).commit("retraining") as commit:
        commit.write(
            MODEL_FEATURES,
            commit.write(MODEL_TERMS, terms_df)
            .select("feature_name")
            .dropna()
            .distinct(),
        )
    saved_terms_df = materialize(
        commit.store.read(MODEL_TERMS).withColumn("held_out", lit(True))
    )
    scored_df = scoring.score_recommendations(
        labelled_df.filter(is_holdout),
        encoded_df.filter(is_holdout),
        saved_terms_df,
        "held_out",
    )
    return scored_df.select(
        "rec_id", "viewed", logistic("log_odds").alias("probability")
    )
