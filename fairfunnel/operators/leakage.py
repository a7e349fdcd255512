"""Detect feature sets that jointly leak a user's cohort, even when no single feature does.

A feature set partitions a model's recommendations into *cells* with identical feature levels. The remaining uncertainty
is the conditional entropy of the cohort given those cells. Features are ranked greedily by entropy reduction, i.e.
their conditional mutual information with the cohort. Selection starts from the best pair because some features, such as
the two halves of a split geohash, are uninformative individually.

Feature logs are sparse: models log only a few features per recommendation. Only present features are counted, and
counts for missing features are derived by subtraction from the totals.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    size,
    sort_array,
    struct,
    when,
)

from fairfunnel.functions.formats import (
    PLAIN_NUMBER,
    is_geographic_feature,
    cast_if_matches,
)
from fairfunnel.operators.enrichment import with_cohort
from fairfunnel.operators.provenance import get_latest_features
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize

# Minimum information gain for a feature set to count as leaking, after a cell-count correction for chance.
LEAKAGE_THRESHOLD_NATS = 0.1
N_NUMERIC_LEVELS = 10

_MODEL = "model_version_id"
_FEATURE = ["model_version_id", "feature_name"]
_TIE_DECIMALS = 9
_REPORT_SCHEMA = (
    "model_version_id long, feature_name string, position int, n_observations long, base_entropy double, "
    "entropy_alone double, entropy_so_far double, n_cells long, leaks boolean"
)


class _CohortCounts(NamedTuple):
    """Total and high-cohort observation counts."""

    n: int
    high: int

    @property
    def nats(self) -> float:
        """Cohort entropy in nats, weighted by the observation count."""
        return sum(
            count * log(self.n / count)
            for count in (self.high, self.n - self.high)
            if count
        )


class _Refinement(NamedTuple):
    """The change in weighted entropy and cell count from adding a feature to a set."""

    nats: float
    n_cells: int


def _weighted_entropy(n: Column, n_high: Column) -> Column:
    return sum(
        when(count > 0, count * ln(n / count)).otherwise(0.0)
        for count in (n_high, n - n_high)
    )


def _cohort_count_aggs() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("high").alias("high")]


def _row_entropy() -> Column:
    return _weighted_entropy(col("n"), col("high"))


def _entropy_reduction(cell_n: Column, cell_high: Column) -> Column:
    """Return the decrease in a cell's weighted entropy when the row's observations are removed."""
    return _weighted_entropy(cell_n, cell_high) - _weighted_entropy(
        cell_n - col("n"), cell_high - col("high")
    )


def _compute_bin_edges(feature_values: DataFrame) -> DataFrame:
    """Compute exact quantile bin edges per feature. Each edge is an inclusive upper bound."""
    numeric_values = feature_values.filter(isnotnull("number")).select(
        *_FEATURE, "number", "rec_id"
    )
    edge_indices = range(1, N_NUMERIC_LEVELS)
    edge_ranks = array(
        *(
            expr(f"({i} * n_positions - 1) div {N_NUMERIC_LEVELS} + 1")
            for i in edge_indices
        )
    )
    ranked = with_position(numeric_values, ["number", "rec_id"], _FEATURE)
    edges = ranked.select(
        *_FEATURE,
        "number",
        explode(F.filter(edge_ranks, lambda rank: rank == col("position"))),
    )
    return edges.groupBy(*_FEATURE).agg(collect_list("number").alias("edges"))


def build_feature_profiles(
    recommendations: DataFrame, features: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count recommendations (``n`` and ``high``) per model and combination of allowed feature ``levels``.

    Numeric values are binned into deciles per model and feature, other values are categorical, and nulls get a null
    level. Only users with a known location are counted. ``recommendations`` must already be deduplicated.
    """
    observations = materialize(
        with_cohort(recommendations, locations).select("rec_id", _MODEL, "is_high")
    )
    allowed = get_latest_features(
        features.filter(~is_geographic_feature("feature_name"))
    )
    number = cast_if_matches("feature_value", PLAIN_NUMBER, "decimal(38,22)")
    feature_values = materialize(
        allowed.join(observations.drop("is_high"), "rec_id").withColumn(
            "number", number
        )
    )
    decile = size(F.filter("edges", lambda edge: edge < col("number"))).cast("string")
    level = (
        when(isnotnull("number"), decile)
        .otherwise(concat(lit("="), "feature_value"))
        .alias("level")
    )
    levels = sort_array(collect_list(struct("feature_name", level))).alias("levels")
    rec_levels = (
        skew_join(feature_values, _compute_bin_edges(feature_values), _FEATURE)
        .groupBy("rec_id")
        .agg(levels)
    )
    profiles = observations.join(rec_levels, "rec_id", "left").withColumn(
        "levels", coalesce("levels", array())
    )
    count_aggs = F.count("*").alias("n"), count_if("is_high").alias("high")
    return materialize(profiles.groupBy(_MODEL, "levels").agg(*count_aggs))


def _evaluate_refinements(
    profiles: DataFrame, selected: Mapping[int, Sequence[str]]
) -> dict[int, dict[str, _Refinement]]:
    """Compute the change in entropy and cell count from adding each candidate to a model's ``selected`` features."""
    selected_df = literal_frame(
        profiles.sparkSession, selected.items(), f"{_MODEL} long, chosen array<string>"
    )

    def is_selected(entry: Column) -> Column:
        return array_contains("chosen", entry["feature_name"])

    cell = F.filter(
        "levels", lambda entry: is_selected(entry) & entry["level"].isNotNull()
    ).alias("cell")
    # Append a null sentinel entry so the aggregation also produces each cell's total.
    candidates = array_append(
        F.filter("levels", lambda entry: ~is_selected(entry)), get("levels", -1)
    )
    entries = profiles.join(broadcast(selected_df), _MODEL).select(
        _MODEL, cell, "n", "high", inline(candidates)
    )
    is_counted = isnull("feature_name") | isnotnull("level")
    masked = entries.withColumns(
        {name: when(is_counted, col(name)).otherwise(0) for name in ("n", "high")}
    )
    splits = (
        masked.groupBy(*_FEATURE, "cell", "level")
        .agg(*_cohort_count_aggs())
        .groupBy(*_FEATURE, "cell")
        .agg(
            *_cohort_count_aggs(),
            F.sum(_row_entropy()).alias("nats"),
            count_if(col("n") > 0).alias("n_levels"),
        )
    )
    cell_n, cell_high = (
        F.max(name).over(Window.partitionBy(_MODEL, "cell")) for name in ("n", "high")
    )
    deltas = splits.select(
        *_FEATURE,
        (col("nats") - _entropy_reduction(cell_n, cell_high)).alias("nats"),
        (col("n_levels") - (col("n") == cell_n).cast("int")).alias("n_cells"),
    )
    refinements = {model: {} for model in selected}
    for model, name, *delta in (
        deltas.dropna().groupBy(*_FEATURE).sum("nats", "n_cells").collect()
    ):
        refinements[model][name] = _Refinement(*delta)
    return refinements


def _compute_pair_entropies(
    profiles: DataFrame,
    totals: Mapping[int, _CohortCounts],
    features: Mapping[int, Sequence[str]],
) -> dict:
    """Compute the weighted conditional entropy of the cohort for each pair of a model's features.

    Pairs that never co-occur are derived from their marginal counts. Spark computes the corrections for
    observations where both features are present.
    """
    non_null_profiles = profiles.withColumn(
        "levels", F.filter("levels", lambda entry: entry["level"].isNotNull())
    )
    entries = non_null_profiles.select("*", explode("levels").alias("own"))
    marginal_counts = materialize(
        entries.groupBy(_MODEL, "own").agg(*_cohort_count_aggs())
    )
    own_name = col("own.feature_name")
    other_name = col("other.feature_name")
    cooccurrences = entries.withColumn("other", explode("levels")).filter(
        own_name != other_name
    )
    pair_counts = (
        cooccurrences.groupBy(_MODEL, "own", "other")
        .agg(*_cohort_count_aggs())
        .groupBy(_MODEL, "own", other_name.alias("partner"))
        .agg(*_cohort_count_aggs(), F.sum(_row_entropy()).alias("nats"))
    )
    joined = skew_join(
        pair_counts,
        marginal_counts.toDF(_MODEL, "own", "whole_n", "whole_high"),
        [_MODEL, "own"],
    )
    # Halve the entropy because each joint cell is counted twice, once per feature.
    correction = F.sum(
        col("nats") / 2 - _entropy_reduction(col("whole_n"), col("whole_high"))
    )
    joint, marginal = defaultdict(lambda: (0, 0, 0.0)), defaultdict(lambda: (0, 0, 0.0))
    corrections = joined.groupBy(_MODEL, own_name, "partner").agg(
        *_cohort_count_aggs(), correction
    )
    joint |= {row[:3]: row[3:] for row in corrections.collect()}
    marginal |= {
        row[:2]: row[2:]
        for row in marginal_counts.groupBy(_MODEL, own_name)
        .agg(*_cohort_count_aggs(), F.sum(_row_entropy()))
        .collect()
    }

    def pair_entropy(model: int, first: str, second: str) -> float:
        a = marginal[model, first]
        b = marginal[model, second]
        both = joint[model, first, second]
        neither = _CohortCounts(
            *(totals[model][i] - a[i] - b[i] + both[i] for i in (0, 1))
        )
        return a[2] + b[2] + both[2] + joint[model, second, first][2] + neither.nats

    return {
        model: {
            pair: pair_entropy(model, *pair) for pair in combinations(sorted(names), 2)
        }
        for model, names in features.items()
    }


def _select_min_entropy(
    entropies: Mapping, n_observations: int
) -> str | tuple[str, str]:
    return min(
        entropies,
        key=lambda names: (
            round(entropies[names] / n_observations, _TIE_DECIMALS),
            names,
        ),
    )


def build_leakage_report(
    profiles: DataFrame, threshold_nats: float = LEAKAGE_THRESHOLD_NATS
) -> DataFrame:
    """Rank each model's features and flag each ``position`` at which the cumulative feature set leaks the cohort.

    ``profiles`` is the materialized output of :func:`build_feature_profiles`. Each selection step runs one aggregation
    for all models. Only per-feature and per-pair statistics are collected to the driver.
    """
    totals = {
        model: _CohortCounts(*counts)
        for model, *counts in profiles.groupBy(_MODEL)
        .agg(*_cohort_count_aggs())
        .collect()
    }
    selected = {model: [] for model in totals}
    univariate = refinements = _evaluate_refinements(profiles, selected)
    pair_entropies = _compute_pair_entropies(profiles, totals, univariate)
    best_pairs = {
        model: _select_min_entropy(nats, totals[model].n)
        for model, nats in pair_entropies.items()
        if nats
    }
    cumulative = {model: _Refinement(total.nats, 1) for model, total in totals.items()}
    rows = []
    while refinements := {
        model: candidates for model, candidates in refinements.items() if candidates
    }:
        for model, candidates in refinements.items():
            n, base_nats, previous = (
                totals[model].n,
                totals[model].nats,
                cumulative[model],
            )
            eligible = candidates.keys() & best_pairs.get(model, ()) or candidates
            name = _select_min_entropy(
                {name: previous.nats + candidates[name].nats for name in eligible}, n
            )
            selected[model].append(name)
            nats, n_cells = cumulative[model] = _Refinement(
                *map(sum, zip(previous, candidates[name], strict=True))
            )
            entropies = (
                max(value / n, 0.0)
                for value in (base_nats, base_nats + univariate[model][name].nats, nats)
            )
            leaks = (base_nats - nats - n_cells) / n >= threshold_nats
            rows.append(
                (model, name, len(selected[model]), n, *entropies, n_cells, leaks)
            )
        pending = {
            model: names
            for model, names in selected.items()
            if len(names) < len(univariate[model])
        }
        refinements = _evaluate_refinements(profiles, pending) if pending else {}
    return literal_frame(profiles.sparkSession, rows, _REPORT_SCHEMA)
