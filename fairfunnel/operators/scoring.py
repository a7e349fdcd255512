"""Linear models over logged features: retraining, replaying served scores and explaining score gaps between cohorts.

A model is a table of terms, so it can have as many features as the log does. A categorical term has a
``feature_value`` and applies on an exact string match. A numeric term has none and multiplies the feature's value,
which is first log-scaled and standardised if the term has a ``centre`` and ``scale``. The unnamed term is the intercept.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log1p,
    signum,
    stddev_pop,
    when,
    zeroifnull,
)

from fairfunnel.functions.arithmetic import logistic, ratio, total
from fairfunnel.functions.formats import (
    PLAIN_NUMBER,
    is_geographic_feature,
    cast_if_matches,
)
from fairfunnel.operators.lasso import OPTIMISER_SLOTS, LassoProblem
from fairfunnel.operators.provenance import get_latest_features, list_id
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.ranking import with_position, with_rank
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize

TERM_SCHEMA = "feature_name string, feature_value string, centre double, scale double, weight double"

# Number formats accepted in retraining. The serving layer only parses plain numbers.
LENIENT_NUMBER_PATTERN = r"\s*[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?\s*"

# Maximum absolute difference from the served score for a replayed score to count as faithful.
SCORE_TOLERANCE = 0.0001

_PENALTY_HALVINGS = 3
_DECIMALS, _RANKING_DECIMALS = 8, 9
_TERM_JOIN_KEYS = ["feature_name", "_level"]


def encode(
    features: DataFrame,
    recommendations: DataFrame,
    group_col: str,
    number_pattern: str = PLAIN_NUMBER,
) -> DataFrame:
    """Parse finite feature values into ``number`` and materialize each recommendation's features, split by ``group_col``."""
    number = cast_if_matches("feature_value", number_pattern, "double")
    latest_features = (
        get_latest_features(features)
        .filter(isnotnull("feature_value"))
        .drop("snapshot_id")
    )
    encoded = latest_features.withColumn(
        "number", when(F.abs(number) < math.inf, number)
    )
    return materialize(
        skew_join(
            encoded, recommendations.select("rec_id", group_col), ["rec_id"], "inner"
        ),
        split_by=[group_col],
    )


def weights_to_terms(weights: DataFrame) -> DataFrame:
    """Conform weights by model version to ``TERM_SCHEMA``, filling missing columns with nulls."""
    empty_terms = literal_frame(
        weights.sparkSession, [], f"model_version_id bigint, {TERM_SCHEMA}"
    )
    return empty_terms.unionByName(weights, allowMissingColumns=True).select(
        *empty_terms.columns
    )


def _log_scaled_value() -> Column:
    """Apply a signed log transform, nearly linear around zero, so that one outlier cannot dominate the scale."""
    return signum("number") * log1p(F.abs("number") / 100)


def _standardised_value() -> Column:
    return (_log_scaled_value() - col("centre")) / col("scale")


def _level_join_key(value: Column) -> Column:
    """Encode a term's value as a join key, using the empty string for numeric terms."""
    return coalesce(concat(lit("="), value), lit(""))


def _build_intercept_term(spark: SparkSession, intercept: float) -> DataFrame:
    return literal_frame(
        spark, [(None, None, None, None, round(intercept, _DECIMALS))], TERM_SCHEMA
    )


def _build_design_matrix(
    labelled: DataFrame, encoded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed terms of the labelled recommendations, and each term's ``amount`` per recommendation."""
    categorical_value = when(isnull("number"), col("feature_value"))
    rows = skew_join(encoded, labelled, ["rec_id"], "left_semi").withColumn(
        "feature_value", categorical_value
    )
    rows = rows.withColumn("_level", _level_join_key(col("feature_value")))
    stddev = F.round(stddev_pop(_log_scaled_value()), 2 * _DECIMALS)
    terms = rows.groupBy(*_TERM_JOIN_KEYS, "feature_value").agg(
        avg(_log_scaled_value()).cast("float").cast("double").alias("centre"),
        when(stddev == 0, 1.0)
        .otherwise(stddev)
        .cast("float")
        .cast("double")
        .alias("scale"),
    )
    indexed_terms = materialize(
        with_position(terms, _TERM_JOIN_KEYS).withColumn("term", col("position") - 1)
    )
    entries = skew_join(
        rows.drop("feature_value"), indexed_terms, _TERM_JOIN_KEYS, "inner"
    ).select(
        col("rec_id").alias("example"),
        "term",
        coalesce(_standardised_value(), lit(1.0)).alias("amount"),
    )
    return indexed_terms, materialize(entries)


def fit_relevance_model(
    recommendations: DataFrame, encoded: DataFrame, n_slots: int = OPTIMISER_SLOTS
) -> DataFrame:
    """Fit the probability that a recommendation is ``viewed``, using only the given recommendations' features.

    The lasso penalty is the largest correlation with the label expected by chance among this many uninformative
    terms, so they get zero weight however many there are. The penalty is reduced if it eliminates every term.
    """
    viewed = col("viewed")
    spark = recommendations.sparkSession
    n_viewed, n_unviewed = recommendations.agg(
        count_if(viewed), count_if(~viewed)
    ).first()
    terms, entries = _build_design_matrix(recommendations.select("rec_id"), encoded)
    if not (n_viewed and n_unviewed and (n_terms := terms.count())):
        return _build_intercept_term(spark, math.log((n_viewed + 1) / (n_unviewed + 1)))
    lasso = LassoProblem(
        recommendations.selectExpr("rec_id AS example", "double(viewed) AS label"),
        entries,
        n_terms,
        n_slots,
    )
    initial_penalty = math.sqrt(
        2 * math.log(n_terms + 1) * n_viewed * n_unviewed / (n_viewed + n_unviewed) ** 3
    )
    for halvings in range(_PENALTY_HALVINGS + 1):
        if not (fit := lasso.fit(initial_penalty / 2**halvings)).weights.isEmpty():
            break
    intercept = _build_intercept_term(spark, fit.intercept)
    return (
        terms.join(fit.weights, "term", "left")
        .fillna(0, "weight")
        .select(*intercept.columns)
        .unionByName(intercept)
    )


def require_no_geographic_features(terms: DataFrame) -> None:
    """Raise ``ValueError`` if the model uses a geographic feature."""
    if geographic_term := terms.filter(is_geographic_feature("feature_name")).first():
        raise ValueError(
            f"refusing to save a model that uses {geographic_term.feature_name}"
        )


def _compute_contributions(
    encoded: DataFrame, terms: DataFrame, model_col: str
) -> DataFrame:
    """Return one row per logged feature and matching model term, with its ``contribution`` to the log odds."""
    weights = terms.withColumn("_level", _level_join_key(col("feature_value"))).drop(
        "feature_value"
    )
    level_keys = array_compact(
        array(_level_join_key(col("feature_value")), when(isnotnull("number"), ""))
    )
    term_value = when(
        col("_level") == "", coalesce(_standardised_value(), "number")
    ).otherwise(1.0)
    matched = skew_join(
        encoded.withColumn("_level", explode(level_keys)),
        weights,
        [model_col, *_TERM_JOIN_KEYS],
        "inner",
    )
    return matched.withColumn("contribution", col("weight") * term_value)


def _deterministic_sum(value: Column) -> Column:
    """Sum values as decimals where they fit, so that the result does not depend on row order."""
    decimal_value = value.try_cast("decimal(28,14)")
    return total(decimal_value).cast("double") + total(value, decimal_value.isNull())


def score_recommendations(
    recommendations: DataFrame, encoded: DataFrame, terms: DataFrame, model_col: str
) -> DataFrame:
    """Add ``log_odds``, using the terms of the model identified by ``model_col``.

    A missing feature contributes zero, which for a standardised term is equivalent to mean imputation. The log odds
    are null where the model has no terms.
    """
    sums = (
        _compute_contributions(encoded, terms, model_col)
        .groupBy("rec_id")
        .agg(_deterministic_sum(col("contribution")).alias("_sum"))
    )
    intercepts = terms.groupBy(model_col).agg(
        total("weight", isnull("feature_name")).alias("_intercept")
    )
    joined = skew_join(
        recommendations.join(sums, "rec_id", "left"), intercepts, [model_col]
    )
    return joined.select(
        *recommendations.columns,
        (col("_intercept") + zeroifnull("_sum")).alias("log_odds"),
    )


def replay(
    recommendations: DataFrame, encoded: DataFrame, terms: DataFrame
) -> DataFrame:
    """Rescore each recommendation from its logged features and ``noise``, and rerank each list.

    ``status`` is ``faithful`` or ``differs``, or else names the missing input. A list is ranked
    only if all its recommendations could be replayed.
    """
    log_odds = col("log_odds") + col("noise")
    replayed_score = col("replayed_score")
    rescored = score_recommendations(
        recommendations, encoded, terms, "model_version_id"
    ).withColumns(
        {
            "replayed_score": logistic(log_odds),
            "merit": F.round(log_odds, _RANKING_DECIMALS),
            "list": list_id(),
        }
    )
    rescored = materialize(rescored)
    incomplete_lists = (
        rescored.filter(replayed_score.isNull())
        .select("list", lit(True).alias("incomplete"))
        .distinct()
    )
    ranked = skew_join(
        with_rank(rescored, ["list"], [desc("merit"), "rec_id"], "place"),
        incomplete_lists,
        ["list"],
    )
    status = (
        when(isnull("log_odds"), "no_model")
        .when(isnull("noise"), "no_noise")
        .when(isnull("score"), "no_score")
        .when(F.abs(replayed_score - col("score")) <= SCORE_TOLERANCE, "faithful")
        .otherwise("differs")
    )
    replayed_rank = when(isnull("incomplete"), col("place"))
    return ranked.select(
        *("rec_id", "model_version_id", "score", "rank", replayed_score),
        status.alias("status"),
        replayed_rank.alias("replayed_rank"),
        (replayed_rank == col("rank")).alias("rank_faithful"),
    )


def summarise_replay_fidelity(replayed: DataFrame) -> DataFrame:
    """Summarise how closely replayed scores and ranks match the served ones, per model and status."""
    return replayed.groupBy("model_version_id", "status").agg(
        count("*").alias("n_recommendations"),
        avg(F.abs(col("replayed_score") - col("score"))).alias("mean_score_error"),
        avg(F.abs(col("replayed_rank") - col("rank"))).alias("mean_rank_shift"),
        avg(col("rank_faithful").cast("int")).alias("same_rank_share"),
    )


def compute_gap_by_feature(
    recommendations: DataFrame, encoded: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute each model feature's mean contribution per cohort, from materialized recommendations with ``is_high``.

    The models are linear, so the per-feature ``gap`` values sum to the gap between the cohorts' mean log odds,
    excluding exploration noise.
    """
    model_col = "model_version_id"
    cohorts = {"high": col("is_high"), "low": ~col("is_high")}
    cohort_sizes = recommendations.groupBy(model_col).agg(
        *(count_if(in_cohort).alias(f"n_{name}") for name, in_cohort in cohorts.items())
    )
    sums = (
        _compute_contributions(
            encoded.join(recommendations.select("rec_id", "is_high"), "rec_id"),
            terms,
            model_col,
        )
        .groupBy(model_col, "feature_name")
        .agg(
            *(
                _deterministic_sum(when(in_cohort, col("contribution"))).alias(name)
                for name, in_cohort in cohorts.items()
            )
        )
    )
    model_features = (
        terms.select(model_col, "feature_name")
        .dropna()
        .distinct()
        .join(cohort_sizes, model_col)
    )
    mean_high, mean_low = (ratio(zeroifnull(name), f"n_{name}") for name in cohorts)
    return model_features.join(sums, [model_col, "feature_name"], "left").select(
        *model_features.columns,
        mean_high.alias("mean_high"),
        mean_low.alias("mean_low"),
        (mean_high - mean_low).alias("gap"),
    )
