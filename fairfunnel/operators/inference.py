"""Statistical inference for conversion gaps: bootstrap confidence intervals and price-adjusted odds ratios."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    percentile,
    pmod,
    when,
    xxhash64,
)

from fairfunnel.functions.conversion import (
    COHORT_COUNT_COLUMNS,
    cohort_sums,
    impact_ratio,
    is_view_or_purchase,
    funnel_step_counts,
)
from fairfunnel.operators.enrichment import assign_user_cohorts, with_cohort
from fairfunnel.plans.frames import literal_frame
from fairfunnel.policy import SEED
from fairfunnel.sources.scratch import materialize

_RESAMPLING_BLOCKS = 32
_MAX_NEWTON_STEPS = 40
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_CONDITION_NUMBER = 1e13


def bootstrap_impact_interval(
    events: DataFrame,
    locations: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute the disparate-impact ratio with a user-level percentile bootstrap confidence interval.

    Users with the same profile (cohort, views and purchases) are interchangeable, so a resample
    only needs a count per profile. The counts come from a two-stage multinomial draw: first across
    blocks of profiles, then within each block in parallel. Resampling cost scales with the number
    of distinct profiles rather than the number of users.
    """
    profile_cols = ["is_high", "views", "purchases"]
    count_cols = list(COHORT_COUNT_COLUMNS)
    user_activity = (
        events.where(is_view_or_purchase())
        .groupBy("user_id")
        .agg(*funnel_step_counts())
    )
    profiles = materialize(
        user_activity.join(assign_user_cohorts(locations), "user_id")
        .groupBy(*profile_cols)
        .agg(count("*").alias("n_users"))
        .withColumn("block", pmod(xxhash64(*profile_cols), lit(_RESAMPLING_BLOCKS)))
    )
    block_sizes = np.zeros(_RESAMPLING_BLOCKS, dtype=np.int64)
    for block, size in profiles.groupBy("block").sum("n_users").collect():
        block_sizes[block] = size

    def resample_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(profile_cols)
        block_id = int(pdf["block"].iloc[0])
        # Every block repeats the first-stage draw with the same seed, so sample sizes are consistent across blocks.
        sample_sizes = np.random.default_rng(seed).multinomial(
            block_sizes.sum(), block_sizes / block_sizes.sum(), n_resamples
        )
        rng = np.random.default_rng([seed, block_id + 1])
        probs = pdf["n_users"].to_numpy() / block_sizes[block_id]
        step_counts = pdf[["views", "purchases"]].to_numpy()
        is_high = pdf[["is_high"]].to_numpy()
        counts_per_user = np.hstack([step_counts * is_high, step_counts * ~is_high])
        counts = [
            rng.multinomial(n_drawn, probs) @ counts_per_user
            for n_drawn in sample_sizes[:, block_id]
        ]
        return pd.DataFrame(counts, columns=count_cols).assign(
            resample=np.arange(n_resamples)
        )

    n_users = col("n_users")
    observed = profiles.agg(
        *cohort_sums(col("views") * n_users, col("purchases") * n_users)
    )
    sample_totals = (
        profiles.groupBy("block")
        .applyInPandas(
            resample_block,
            ", ".join(f"{name} bigint" for name in (*COHORT_COUNT_COLUMNS, "resample")),
        )
        .unionByName(observed, allowMissingColumns=True)
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in COHORT_COUNT_COLUMNS))
    )
    tail_prob = (1 - confidence) / 2
    summary = sample_totals.agg(
        F.max(when(isnull("resample"), impact_ratio())).alias("di_ratio"),
        percentile(
            when(isnotnull("resample"), impact_ratio()), [tail_prob, 1 - tail_prob]
        ).alias("ends"),
    )
    ci_bounds = when(isnotnull("di_ratio"), col("ends"))
    return summary.select(
        lit(int(block_sizes.sum())).cast("bigint").alias("n_users"),
        "di_ratio",
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def estimate_conversion_odds_ratios(
    events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Estimate odds ratios from a logistic regression of purchase versus view on log price and cohort.

    A cohort odds ratio below 1 indicates a gap that price does not explain. Events are first
    aggregated to counts per cohort and price, which preserves the likelihood. The ratios are null
    if the likelihood has no unique finite maximum.
    """
    terms = {
        "intercept": lit(1.0),
        "log_price": ln("price"),
        "high_cohort": col("is_high").cast("double"),
    }
    eligible_events = events.where(is_view_or_purchase() & (col("price") > 0))
    counts = materialize(
        with_cohort(eligible_events, locations)
        .groupBy("is_high", "price")
        .agg(
            count("*").alias("trials"),
            count_if(col("event_type") == "purchase").alias("hits"),
        )
        .withColumns(terms)
    )
    successes, trials = counts.agg(F.sum("hits"), F.sum("trials")).fillna(0).first()
    coefficients = None
    if 0 < successes < trials:
        coefficients = _fit_logistic(
            counts,
            list(terms),
            np.array([math.log(successes / (trials - successes)), 0, 0]),
        )
    odds_ratios = (
        [None] * len(terms) if coefficients is None else np.exp(coefficients).tolist()
    )
    rows = [
        (term, odds_ratio, trials)
        for term, odds_ratio in zip(terms, odds_ratios, strict=True)
    ]
    return literal_frame(
        events.sparkSession,
        rows,
        "term string, odds_ratio double, n_observations bigint",
    )


def _fit_logistic(
    counts: DataFrame, terms: list[str], initial_coefficients: np.ndarray
) -> np.ndarray | None:
    """Maximise the binomial likelihood of ``hits`` out of ``trials`` using Newton's method with step halving.

    Spark aggregates the gradient and Hessian, so the driver only solves a small linear system.
    """
    coefficients = initial_coefficients
    step = np.zeros(len(terms))
    best_loglik = -math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        loglik, gradient, neg_hessian = _evaluate_log_likelihood(
            counts, terms, coefficients + step
        )
        if loglik < best_loglik and not math.isclose(
            loglik, best_loglik, rel_tol=1e-12
        ):
            step /= 2
            continue
        if np.linalg.cond(neg_hessian) > _MAX_CONDITION_NUMBER:
            return None
        coefficients = coefficients + step
        best_loglik = loglik
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
    return None


def _evaluate_log_likelihood(
    counts: DataFrame, terms: list[str], coefficients: np.ndarray
) -> tuple:
    """Return the log-likelihood, its gradient and its negative Hessian."""
    logit, p, successes, trials = map(col, ("logit", "p", "hits", "trials"))
    predictors = [col(term) for term in terms]
    scored = counts.withColumn(
        "logit",
        sum(x * float(c) for x, c in zip(predictors, coefficients, strict=True)),
    )
    softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    residual = successes - trials * p
    variance = trials * p * (1 - p)
    sums = scored.withColumn("p", 1 / (1 + exp(-logit))).agg(
        F.sum(successes * logit - trials * softplus),
        array(*(F.sum(residual * x) for x in predictors)),
        array(
            *(array(*(F.sum(variance * x * y) for y in predictors)) for x in predictors)
        ),
    )
    return sums.first()
