"""Rerank the high cohort's recommendation lists to make price exposure fair with minimal utility loss.

Rank ``r`` has position weight ``1 / r``. A model's exposure ratio is the high cohort's position-weighted mean price
divided by the low cohort's, and its utility is the position-weighted sum of scores. The limit on the ratio couples all
lists. A *Lagrange multiplier* on price decouples them: sorting each list by ``score - multiplier * price`` is optimal
for the resulting exposure. The problem reduces to finding the smallest multiplier that satisfies the limit, and each
pass over the lists evaluates many candidates at once for all models.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, nullif, when, xxhash64

from fairfunnel.operators.assessment import MAX_THRESHOLDS, EXPOSURE_RATIO
from fairfunnel.operators.enrichment import with_cohort
from fairfunnel.operators.provenance import list_id
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.ranking import with_rank
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize

UNCHANGED = "unchanged"
REPAIRED = "repaired"
UNREACHABLE = "unreachable"

_MODEL_COLUMN = "model_version_id"
# Scores differ by at most 1 and prices by at least a cent, so the highest multiplier sorts by price alone.
_LOWEST_MULTIPLIER = 1e-24
_HIGHEST_MULTIPLIER = 1024.0
_TRIALS_PER_PASS = 15
# Jitter the scores so that identical lists do not all change order at the same multiplier.
_JITTER = 1e-9
# Stop once the loss is provably within this relative gap of the optimum, or at most one swap remains undecided.
_OPTIMALITY_GAP = 0.002
_COSTLIEST_SWAP = 0.5
_NARROW = 1e-4
_RATIO_DECIMALS, _LOSS_DECIMALS = 12, 9


class _TrialResult(NamedTuple):
    """A model's exposure ratio and utility loss for one multiplier."""

    multiplier: float
    ratio: float
    loss: float


@dataclass
class _MultiplierSearch:
    """The trials that bracket a model's smallest feasible multiplier, and a lower bound on its utility loss."""

    too_low: _TrialResult
    sufficient: _TrialResult
    least_loss: float = 0.0

    def learn(
        self, trial: _TrialResult, limit: float, exposure_per_ratio: float
    ) -> None:
        """Tighten the bounds. By weak duality, no fair ranking loses less than ``loss + multiplier * excess``."""
        excess = (trial.ratio - limit) * exposure_per_ratio
        self.least_loss = max(self.least_loss, trial.loss + trial.multiplier * excess)
        if self.too_low.multiplier < trial.multiplier < self.sufficient.multiplier:
            if trial.ratio <= limit:
                self.sufficient = trial
            else:
                self.too_low = trial

    def next_multipliers(self) -> list[float]:
        """Return log-spaced multipliers to evaluate next, or an empty list if the search has converged."""
        low = max(self.too_low.multiplier, _LOWEST_MULTIPLIER)
        high = self.sufficient.multiplier
        tolerance = _OPTIMALITY_GAP * self.least_loss + (
            _COSTLIEST_SWAP if high - low < _NARROW * high else 0
        )
        if self.sufficient.loss - self.least_loss <= tolerance:
            return []
        grid = {
            low * (high / low) ** (step / (_TRIALS_PER_PASS + 1))
            for step in range(1, _TRIALS_PER_PASS + 1)
        }
        return sorted(multiplier for multiplier in grid if low < multiplier < high)


def build_ranked_offers(
    recommendations: DataFrame, locations: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Materialize the recommendations with a user location, a score in [0, 1] and a ``price``, adding ``base_rank``.

    ``recommendations`` must already be deduplicated.
    """
    prices = catalogue.filter(col("base_price") >= 0).selectExpr(
        "product_id", "double(base_price) AS price"
    )
    scored = with_cohort(recommendations.filter(col("score").between(0, 1)), locations)
    offers = skew_join(scored, prices, ["product_id"], "inner").select(
        "rec_id",
        _MODEL_COLUMN,
        "is_high",
        list_id().alias("list"),
        col("score").cast("double"),
        "price",
    )
    return materialize(
        with_rank(materialize(offers), ["list"], [desc("score"), "rec_id"], "base_rank")
    )


def _rerank_offers(
    offers: DataFrame, multipliers: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Compute ``new_rank`` for the given models' high-cohort offers, with one row per offer and ``multiplier``."""
    lookup = literal_frame(
        offers.sparkSession,
        multipliers.items(),
        f"{_MODEL_COLUMN} long, multipliers array<double>",
    )
    noise = xxhash64("list", "score", "price") / 2.0**63 * _JITTER
    high_cohort = (
        offers.filter("is_high")
        .withColumn("noisy_score", col("score") + noise)
        .join(broadcast(lookup), _MODEL_COLUMN)
    )
    multiplier = col("multiplier")
    net_cost = multiplier * col("price") - when(
        multiplier < _HIGHEST_MULTIPLIER, col("noisy_score")
    ).otherwise(0)
    return with_rank(
        high_cohort,
        ["list"],
        [net_cost, "base_rank"],
        "new_rank",
        each=("multiplier", "multipliers"),
    )


def _evaluate_multipliers(
    offers: DataFrame,
    multipliers: Mapping[int, Sequence[float]],
    scales: Mapping[int, float],
) -> list[tuple[int, _TrialResult]]:
    row_loss = col("score") * (1 / col("base_rank") - 1 / col("new_rank"))
    sums = (
        _rerank_offers(offers, multipliers)
        .groupBy(_MODEL_COLUMN, "multiplier")
        .agg(F.sum(_exposure("new_rank")), F.sum(row_loss))
    )
    return [
        (
            model,
            _TrialResult(
                multiplier,
                round(exposure / scales[model], _RATIO_DECIMALS),
                abs(round(loss, _LOSS_DECIMALS)),
            ),
        )
        for model, multiplier, exposure, loss in sorted(sums.collect())
    ]


def _exposure(rank_col: str) -> Column:
    return col("price") / col(rank_col)


def rerank_for_fairness(
    offers: DataFrame, limit: float = MAX_THRESHOLDS[EXPOSURE_RATIO]
) -> DataFrame:
    """Compute ``new_rank`` for :func:`build_ranked_offers` rows, with per-model ``status``, ratios and utility loss.

    A model whose ratio is undefined or within the limit is unchanged. If even sorting by ascending price exceeds the
    limit, that order is used and the model is marked unreachable.
    """
    is_high = col("is_high")
    weight = 1 / col("base_rank")
    exposure_high, exposure_low = (
        F.sum(when(cond, _exposure("base_rank"))) for cond in (is_high, ~is_high)
    )
    scale = nullif(
        exposure_low / F.sum(when(~is_high, weight)) * F.sum(when(is_high, weight)),
        lit(0.0),
    )
    model_stats = (
        offers.groupBy(_MODEL_COLUMN)
        .agg(scale, F.round(exposure_high / scale, _RATIO_DECIMALS))
        .collect()
    )
    scales, base_ratios = ({row[0]: row[i] for row in model_stats} for i in (1, 2))

    over_limit = {
        model: [_HIGHEST_MULTIPLIER]
        for model, ratio in base_ratios.items()
        if (ratio or -math.inf) > limit
    }
    best_trials = (
        dict(_evaluate_multipliers(offers, over_limit, scales)) if over_limit else {}
    )
    searches = {
        model: _MultiplierSearch(
            _TrialResult(0.0, base_ratios[model], 0.0), price_only_trial
        )
        for model, price_only_trial in best_trials.items()
        if price_only_trial.ratio <= limit
    }
    while candidates := {
        model: grid
        for model, search in searches.items()
        if (grid := search.next_multipliers())
    }:
        for model, trial in _evaluate_multipliers(offers, candidates, scales):
            searches[model].learn(trial, limit, scales[model])
    best_trials |= {model: search.sufficient for model, search in searches.items()}

    def summarize_model(model: int) -> tuple:
        status = (
            REPAIRED
            if model in searches
            else UNREACHABLE if model in best_trials else UNCHANGED
        )
        best_trial = best_trials.get(model, _TrialResult(0.0, base_ratios[model], 0.0))
        return model, status, base_ratios[model], best_trial.ratio, best_trial.loss

    schema = f"{_MODEL_COLUMN} long, status string, ratio_before double, ratio_after double, utility_lost double"
    summaries = literal_frame(
        offers.sparkSession, map(summarize_model, base_ratios), schema
    )
    unchanged = offers.filter(
        ~(is_high & col(_MODEL_COLUMN).isin(list(best_trials)))
    ).withColumn("new_rank", col("base_rank"))
    reranked = _rerank_offers(
        offers, {model: [trial.multiplier] for model, trial in best_trials.items()}
    )
    ranks = unchanged.unionByName(reranked.select(unchanged.columns)).join(
        broadcast(summaries), _MODEL_COLUMN
    )
    cohort = when(is_high, "high").otherwise("low").alias("cohort")
    return ranks.select(
        "rec_id", _MODEL_COLUMN, cohort, "base_rank", "new_rank", *summaries.columns[1:]
    )
