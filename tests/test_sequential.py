"""The confidence sequence matches its definition, rarely blocks a fair model, and detects injected bias."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fairfunnel.cli import GATE_FAILED_EXIT_CODE, main
from fairfunnel.jobs import drills, fairness
from fairfunnel.operators.sequential import (
    ALPHA,
    compute_odds_bounds,
    compute_running_counts,
    with_decisions,
)
from tests.tables import (
    timestamp_at,
    column,
    make_event,
    location,
    recommendation,
    session,
    collect_sorted_tuples,
)


def is_in_confidence_set(hits, misses, odds):
    n, probability = hits + misses, odds / (1 + odds)
    return (n + 1) * math.comb(n, hits) * probability**hits * (
        1 - probability
    ) ** misses >= ALPHA


@pytest.mark.parametrize(
    ("hits", "misses"), [(0, 0), (0, 7), (3, 0), (1, 1), (40, 55), (1, 900)]
)
def test_odds_bounds_are_confidence_set_endpoints(hits, misses):
    (lower,), (upper,) = compute_odds_bounds(np.array([hits]), np.array([misses]))
    assert (lower == 0, upper == math.inf) == (hits == 0, misses == 0)
    for bound, outward_factor in ((lower, 1 - 1e-9), (upper, 1 + 1e-9)):
        if 0 < bound < math.inf:
            assert is_in_confidence_set(
                hits, misses, bound / outward_factor
            ) and not is_in_confidence_set(hits, misses, bound * outward_factor)


def test_false_positive_rate_at_threshold_stays_below_alpha_over_365_daily_checks():
    rng = np.random.default_rng(10)
    high_counts, low_counts = (
        rng.poisson(rate, (400, 365)).cumsum(axis=1) for rate in (17, 20)
    )
    with np.errstate(divide="ignore"):
        wald_bound = (
            high_counts
            / low_counts
            * np.exp(1.96 * np.sqrt(1 / high_counts + 1 / low_counts))
        )
    _, sequential_bound = compute_odds_bounds(high_counts, low_counts)
    sequential_block_rate, wald_block_rate = (
        (bound < 0.85).any(axis=1).mean() for bound in (sequential_bound, wald_bound)
    )
    assert sequential_block_rate < ALPHA < wald_block_rate / 3


def test_detects_suppressed_conversions(spark, make_shop):
    event_types = ["view"] * 3 + ["purchase"]
    events = [
        make_event(
            user_id=n % 2,
            event_type=event_types[n // 2 % 4],
            event_time=timestamp_at(10 * n),
            user_session=session(n % 2),
        )
        for n in range(60_000)
    ]
    shop = make_shop(
        ecommerce_events=events, user_location=[location(0, 0.1), location(1, 0.9)]
    )

    def get_latest_decision(events_df, event_type_col):
        facts = events_df.withColumns(
            {"model_version_id": lit(1), "is_high": col("user_id") == 1}
        )
        counts = compute_running_counts(
            facts.withColumnRenamed(event_type_col, "event_type_code")
        )
        return collect_sorted_tuples(with_decisions(counts), "day", "decision")[-1][1]

    assert (
        get_latest_decision(
            spark.read.parquet(f"{shop}/ecommerce_events.parquet"), "event_type"
        )
        == "pass"
    )
    assert (
        get_latest_decision(drills.suppress_conversions(spark, shop), "new_event_type")
        == "block"
    )


def test_block_decision_persists_and_cli_exits_with_failure(spark, make_shop, out):
    daily_counts = [
        (0, 1, "view", 50),
        (1, 2, "view", 50),
        (1, 2, "purchase", 30),
        (3, 1, "purchase", 90),
    ]
    events = [
        make_event(
            user_id=user,
            event_type=event_type,
            event_time=timestamp_at(second, days=day),
            user_session=session(user),
        )
        for day, user, event_type, n in daily_counts
        for second in range(n)
    ]
    shop = make_shop(
        ecommerce_events=events * 2,
        user_location=[location(1, 0.9), location(2, 0.1)],
        recommendation_log=[
            recommendation(user, user_id=user, session_uuid=session(user))
            for user in (1, 2)
        ],
    )
    decisions_df = fairness.sequential_fairness_gate(spark, shop)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            decisions_df, "day", "purchases_high", "purchases_low", "decision"
        )
    ] == [
        (0, 0, "undecided"),
        (0, 30, "block"),
        (90, 30, "block"),
    ]
    assert (
        column(decisions_df, "ratio_low")[:2] == [None, 0]
        and column(decisions_df, "ratio_low")[2] > 1
    )
    assert (
        main(["sequential_fairness_gate", "--data", shop, "--out", out], spark)
        == GATE_FAILED_EXIT_CODE
    )
