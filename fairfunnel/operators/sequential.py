"""Bound disparate impact with a confidence sequence, which stays valid under continuous monitoring.

Given the views, a purchase comes from the high cohort with odds ``ratio * views_high / views_low``. Mixing that
probability's likelihood over a uniform prior gives a martingale (Robbins, 1970), and by Ville's inequality the
probability of ever excluding the true ratio is at most ``alpha``. A fixed-sample interval checked every night would
eventually block a fair model. The guarantee assumes independent purchases and a stable split of views between cohorts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fairfunnel.functions.clock import utc_day
from fairfunnel.functions.conversion import COHORT_COUNT_COLUMNS, cohort_counts
from fairfunnel.plans.workers import ship_package
from fairfunnel.policy import DEPLOYMENT_THRESHOLD

ALPHA = 0.05
BLOCK = "block"
PASS = "pass"
UNDECIDED = "undecided"

_MAX_LOG_ODDS, _BISECTIONS = 200.0, 64


def compute_odds_bounds(
    successes: np.ndarray, failures: np.ndarray, alpha: float = ALPHA
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper confidence bounds on the odds of success, or 0 and infinity where unbounded."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_mixture = (
        log_gamma(successes + 1)
        + log_gamma(failures + 1)
        - log_gamma(successes + failures + 2)
    )

    def bisect_bound(outside: np.ndarray) -> np.ndarray:
        epsilon = math.exp(-_MAX_LOG_ODDS / 2)
        inside = np.log(successes + epsilon) - np.log(failures + epsilon)
        for _ in range(_BISECTIONS):
            midpoint = (inside + outside) / 2
            log_likelihood = -successes * np.logaddexp(
                0, -midpoint
            ) - failures * np.logaddexp(0, midpoint)
            in_confidence_set = log_likelihood - log_mixture >= math.log(alpha)
            inside = np.where(in_confidence_set, midpoint, inside)
            outside = np.where(in_confidence_set, outside, midpoint)
        return np.exp(inside)

    max_log_odds = np.full(np.shape(successes), _MAX_LOG_ODDS)
    return np.where(successes > 0, bisect_bound(-max_log_odds), 0.0), np.where(
        failures > 0, bisect_bound(max_log_odds), math.inf
    )


def compute_running_counts(facts: DataFrame) -> DataFrame:
    """Return each model's cumulative cohort counts for every ``day`` on which it has facts."""
    daily_counts = facts.groupBy(
        "model_version_id", utc_day("event_time").alias("day")
    ).agg(*cohort_counts("event_type_code"))
    return daily_counts.withColumns(
        {name: F.sum(name).over(_cumulative_window()) for name in COHORT_COUNT_COLUMNS}
    )


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy("model_version_id").orderBy("day")


def with_decisions(
    counts: DataFrame, threshold: float = DEPLOYMENT_THRESHOLD, alpha: float = ALPHA
) -> DataFrame:
    """Add ``ratio_low``, ``ratio_high`` and ``decision`` to the output of :func:`compute_running_counts`.

    A bound is null if it is infinite or a cohort has no views. A model is blocked permanently once its upper bound
    falls below the threshold. Otherwise it passes on days when its lower bound is at or above the threshold.
    """
    ship_package(counts.sparkSession)

    def append_ratio_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views_high, purchases_high, views_low, purchases_low = (
                batch[name].to_numpy() for name in COHORT_COUNT_COLUMNS
            )
            has_no_views = (views_high == 0) | (views_low == 0)
            view_ratio = views_low.clip(1) / views_high.clip(1)
            odds_bounds = compute_odds_bounds(purchases_high, purchases_low, alpha)
            for name, odds in zip(
                ("ratio_low", "ratio_high"), odds_bounds, strict=True
            ):
                batch = batch.append_column(
                    name,
                    pa.array(odds * view_ratio, mask=has_no_views | np.isinf(odds)),
                )
            yield batch

    counts_with_bounds = counts.mapInArrow(
        append_ratio_bounds,
        f"{counts.schema.toDDL()}, ratio_low double, ratio_high double",
    )
    is_blocked = F.min("ratio_high").over(_cumulative_window()) < threshold
    decision = when(is_blocked, BLOCK).when(col("ratio_low") >= threshold, PASS)
    return counts_with_bounds.withColumn("decision", decision.otherwise(UNDECIDED))
