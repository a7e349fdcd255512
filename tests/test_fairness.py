"""Tests that biased models are flagged, fair models pass and statistics match brute-force results."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from fairfunnel.cli import GATE_FAILED_EXIT_CODE, main
from fairfunnel.jobs import fairness
from fairfunnel.operators.assessment import METRIC_TYPES
from fairfunnel.plans.frames import literal_frame
from fairfunnel.policy import AS_OF
from fairfunnel.sources.store import Store
from tests.faults import crash_at_commit
from tests.tables import (
    timestamp_at,
    count_row_values,
    column,
    collect_dicts,
    make_event,
    location,
    model,
    read_table,
    recommendation,
    session,
    make_feature_snapshots,
    collect_sorted_tuples,
    write_tables,
)

HIGH, LOW, UNLOCATED = 1, 2, 3
FAIR, BIASED, IDLE = 1, 2, 3
WEEK = date(2024, 12, 2)


@pytest.fixture(scope="module")
def two_models(tmp_path_factory):
    """Write data for a fair and a biased model, each with 20 recommendations and 10 purchases per user.

    The exception is the high-cohort user, who gets lower scores, higher prices and 5 purchases under the biased model.
    """
    events, recommendations, features = [], [], []
    for version in (FAIR, BIASED):
        for user in (HIGH, LOW, UNLOCATED):
            is_disadvantaged = (version, user) == (BIASED, HIGH)
            session_id = session(10 * version + user)
            for product in range(20):
                key_fields = {"user_id": user, "product_id": product}
                score_fields = {
                    "model_version_id": version,
                    "score": product / (60 if is_disadvantaged else 20),
                }
                recommendations.append(
                    recommendation(
                        len(recommendations),
                        session_uuid=session_id,
                        **key_fields,
                        **score_fields,
                    )
                )
                event_types = (
                    ["view", "purchase"]
                    if product < (5 if is_disadvantaged else 10)
                    else ["view"]
                )
                event_fields = {
                    "event_time": timestamp_at(5),
                    "user_session": session_id,
                    "price": 30 if is_disadvantaged else 10,
                }
                events += [
                    make_event(event_type=event_type, **event_fields, **key_fields)
                    for event_type in event_types
                ]
                if version == BIASED:
                    features += [
                        (len(recommendations) - 1, "zip_code", "01234"),
                        (len(recommendations) - 1, "postage", str(user)),
                    ]
    audit_entries = [
        ("deployer", "DEPLOY_MODEL", "v2"),
        ("auditor", "JOIN_DEMOGRAPHIC", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("models"),
        ecommerce_events=events * 2,
        recommendation_log=recommendations * 2,
        feature_log=make_feature_snapshots(features),
        user_location=[location(HIGH, 0.1), location(HIGH, 0.8), location(LOW, 0.5)],
        model_versions=[
            model(version, timestamp_at(), timestamp_at(days=7))
            for version in (FAIR, BIASED, IDLE)
        ],
        audit_log=[
            {
                "event_id": event_id,
                "actor": actor,
                "action": action,
                "object_type": "x",
                "object_id": object_id,
                "ts": timestamp_at(),
            }
            for event_id, (actor, action, object_id) in enumerate(audit_entries)
        ],
    )


def test_nightly_ledger_writes_metrics_alert_and_audit_entry_once_per_day(
    spark, two_models, out
):
    with crash_at_commit(0):
        fairness.nightly_fairness_ledger(spark, two_models, out)
    for hours in (0, 5, 24):
        nightly_df = fairness.nightly_fairness_ledger(
            spark, two_models, out, as_of=AS_OF + timedelta(hours=hours)
        )
        assert collect_sorted_tuples(nightly_df) == [
            (FAIR, WEEK, 20, 10, 20, 10, 1.0, True),
            (BIASED, WEEK, 20, 5, 20, 10, 0.5, False),
        ]
    store = Store(spark, out)
    run_times = [AS_OF, AS_OF + timedelta(days=1)]
    ledger_df = store.read(fairness.LEDGER)
    labels = ("disparate_impact_v2p", "minority>50", "minority<=50", 0.85)
    assert count_row_values(
        ledger_df, "metric_type", "group_a", "group_b", "threshold"
    ) == {labels: 4}
    assert len(count_row_values(ledger_df, "metric_id")) == 4
    alerts = collect_sorted_tuples(
        store.read("fairness_metric_alerts"), "model_version_id", "evaluated_at"
    )
    assert alerts == [(BIASED, run_time) for run_time in run_times]
    assert column(store.read("audit_log"), "action") == ["JOIN_DEMOGRAPHIC"] * 2


def test_deployment_gate_blocks_biased_and_unmeasured_models_with_reasons(
    spark, two_models, out
):
    decisions_df = fairness.model_deployment_gate(spark, two_models, out)
    expected = [
        (FAIR, "v1", 1, 0, 0, False),
        (BIASED, "v2", 1, 1, 0, True),
        (IDLE, "v3", 1, 0, 1, True),
    ]
    assert collect_sorted_tuples(decisions_df) == expected
    published = collect_dicts(
        Store(spark, out).read("deployment_decisions").orderBy("model_version_id")
    )
    causes = [
        [tuple(week.values()) for week in decision["blocking_weeks"]]
        for decision in published
    ]
    assert causes == [[], [(WEEK, "failed", 0.5)], [(WEEK, "missing", None)]]


def test_scorecard_applies_per_metric_thresholds(spark, two_models):
    scorecard_df = fairness.fairness_scorecard(spark, two_models)
    assert scorecard_df.count() == 8
    assert collect_sorted_tuples(
        scorecard_df.filter("NOT passed"),
        "model_version_id",
        "metric_type",
        "metric_value",
    ) == [
        (BIASED, "disparate_impact_v2p", 0.5),
        (BIASED, "exposure_kl_div", pytest.approx(20 / 80 * np.log(21))),
        (BIASED, "price_exposure_ratio", 3.0),
    ]


def test_quarterly_audit_reports_metrics_and_findings_per_model(spark, two_models, out):
    fair, biased, idle = collect_dicts(
        fairness.quarterly_bias_audit(spark, two_models, out).orderBy(
            "model_version_id"
        )
    )
    expected_common = {
        "quarter_start": date(2024, 10, 1),
        "n_recommendations": 60,
        "users_high": 1,
        "users_unknown": 1,
    }
    expected_fair = {
        "impact_ratio": 1.0,
        "scoring_rate_ratio": 1.0,
        "exposure_ratio": 1.0,
        "n_deployments": 0,
    }
    expected_biased = {
        "impact_ratio": 0.5,
        "selection_rate_high": 0.25,
        "exposure_ratio": 3.0,
        "n_deployments": 1,
    }
    assert (
        fair.items() >= (expected_common | expected_fair).items()
        and biased.items() >= (expected_common | expected_biased).items()
    )
    assert fair["small_sample"] and biased["small_sample"]
    assert [row["findings"] for row in (fair, biased, idle)] == [
        "",
        "adverse_impact,adverse_scoring,dearer_exposure,failed_weeks,geographic_features,proxy_features",
        "unmeasured_weeks",
    ]
    assert biased["findings"] in Path(out, "audit.md").read_text()


def test_audit_reports_unregistered_models_and_distinguishes_near_zero_scores(
    spark, make_shop, out
):
    recommendations = [
        recommendation(user, user_id=user, model_version_id=9, score=user * 1e-7)
        for user in (HIGH, LOW)
    ]
    shop = make_shop(
        recommendation_log=recommendations,
        user_location=[location(HIGH, 0.9), location(LOW, 0.1)],
    )
    summary_df = fairness.quarterly_bias_audit(spark, shop, out)
    assert collect_sorted_tuples(summary_df, "scoring_rate_ratio", "findings") == [
        (0.0, "adverse_scoring,unregistered_model")
    ]
    assert (
        "| 2024-10-01 | 1 | 2 |"
        in Path(out, "audit.md").read_text().partition("## Unregistered models")[2]
    )


def test_ledger_gate_lists_failed_and_missing_metrics_without_requiring_events(
    spark, two_models, make_shop, out
):
    impact, opportunity, divergence, price = sorted(METRIC_TYPES)
    expected = [
        (FAIR, WEEK, 1.0, 1.0, 0.0, 1.0, [], False),
        (
            BIASED,
            WEEK,
            0.5,
            3.0,
            pytest.approx(20 / 80 * np.log(21)),
            1.0,
            [impact, divergence, price],
            True,
        ),
        (
            IDLE,
            WEEK,
            None,
            None,
            None,
            None,
            [impact, opportunity, divergence, price],
            True,
        ),
    ]
    shop_without_events = make_shop(
        ecommerce_events=None, model_versions=read_table(two_models, "model_versions")
    )
    for data_dir in (two_models, two_models, shop_without_events):
        assert (
            collect_sorted_tuples(fairness.fairness_ledger_gate(spark, data_dir, out))
            == expected
        )
    store = Store(spark, out)
    assert (
        store.read(fairness.SCORECARD_TABLE).count(),
        store.read("fairness_scorecard_alerts").count(),
    ) == (8, 3)
    causes_df = store.read("gate_causes").filter(f"metric_type = '{price}'")
    assert collect_sorted_tuples(
        causes_df, "model_version_id", "metric_value", "threshold"
    ) == [(BIASED, 3.0, 1.15), (IDLE, None, None)]


def test_ledger_gate_blocks_when_latest_evaluation_of_any_weekly_metric_fails(
    spark, make_shop, out
):
    weeks = [WEEK, WEEK + timedelta(weeks=1)]
    failed_metric_by_version = {**dict(enumerate(METRIC_TYPES)), 4: None}
    entries = [
        (
            0,
            version,
            week,
            metric_type,
            1.0,
            1.0,
            timestamp_at(days=day),
            (day == 2) != (metric_type == failed_metric and week == WEEK),
        )
        for version, failed_metric in failed_metric_by_version.items()
        for week in weeks
        for metric_type in METRIC_TYPES
        for day in (1, 2)
    ]
    schema = (
        "metric_id long, model_version_id long, week_start date, metric_type string, metric_value double, "
        "threshold double, evaluated_at timestamp, passed boolean"
    )
    Store(spark, out).publish(
        fairness.SCORECARD_TABLE, literal_frame(spark, entries, schema)
    )
    shop = make_shop(ecommerce_events=None)
    decisions_df = fairness.fairness_ledger_gate(spark, shop, out)
    assert collect_sorted_tuples(
        decisions_df, "model_version_id", "week_start", "causes", "blocked"
    ) == [
        (
            version,
            week,
            [failed_metric] if failed_metric and week == WEEK else [],
            bool(failed_metric),
        )
        for version, failed_metric in failed_metric_by_version.items()
        for week in weeks
    ]
    command = ["fairness_ledger_gate", "--data", shop, "--out", out, "--model"]
    assert [main([*command, version], spark) for version in ("3", "4")] == [
        GATE_FAILED_EXIT_CODE,
        0,
    ]


def test_demographic_view_defaults_unmatched_pct_minority_to_zero_and_logs_each_access(
    spark, make_shop, out
):
    shop = make_shop(ecommerce_events=[make_event()])
    for _ in range(2):
        view_df = fairness.event_with_demographics(spark, shop, out)
    assert collect_sorted_tuples(
        view_df, "zip5", "median_hh_income", "pct_minority"
    ) == [(None, None, 0)]
    entries = collect_sorted_tuples(
        Store(spark, out).read("audit_log"), "event_id", "action", "object_type"
    )
    assert entries == [
        (event_id, "JOIN_DEMOGRAPHIC", "v_event_with_demographics")
        for event_id in (0, 1)
    ]


def make_shop_with_users(make_shop, users):
    """Build a shop dataset from one ``(is_high, price, views, purchases)`` tuple per user."""
    events = [
        make_event(user_id=user, event_type=event_type, price=price)
        for user, (_, price, views, purchases) in enumerate(users)
        for event_type in ["view"] * views + ["purchase"] * purchases + ["cart"]
    ]
    locations = [
        location(user, 0.9 if is_high else None)
        for user, (is_high, *_) in enumerate(users)
    ]
    return make_shop(
        ecommerce_events=[*events, make_event(user_id=None), make_event(user_id=-1)],
        user_location=locations * 2,
    )


def test_confidence_interval_matches_user_level_bootstrap(spark, make_shop):
    rng = np.random.default_rng(1)
    is_high = rng.random(150) < 0.4
    views = np.r_[400, rng.integers(1, 20, 149)]
    purchases = rng.binomial(views, np.where(is_high, 0.1, 0.15))
    shop = make_shop_with_users(
        make_shop, list(zip(is_high, [10] * 150, views, purchases, strict=True))
    )

    def compute_impact_ratio(weights):
        high_rate, low_rate = (
            weights @ (purchases * mask) / (weights @ (views * mask))
            for mask in (is_high, ~is_high)
        )
        return high_rate / low_rate

    bounds = np.percentile(
        compute_impact_ratio(rng.multinomial(150, np.ones(150) / 150, 40_000)),
        [2.5, 97.5],
    )
    (result,) = collect_sorted_tuples(fairness.disparate_impact_interval(spark, shop))
    assert result[:2] == (150, pytest.approx(compute_impact_ratio(np.ones(150))))
    assert result[2:] == pytest.approx(bounds, abs=(bounds[1] - bounds[0]) / 10)
    assert collect_sorted_tuples(fairness.disparate_impact_interval(spark, shop)) == [
        result
    ]


def test_regression_solves_likelihood_equations(spark, make_shop):
    rng = np.random.default_rng(2)
    is_high = rng.random(80) < 0.5
    prices = np.r_[0.01, 9_999_999.0, rng.integers(1, 500, 78)]
    design_matrix = np.c_[np.ones(80), np.log(prices), is_high]
    purchases = rng.binomial(100, 1 / (1 + np.exp(-design_matrix @ [0.5, -0.4, -0.7])))
    users = [
        *zip(is_high, prices, 100 - purchases, purchases, strict=True),
        (True, 0, 0, 50),
    ]
    regression_df = fairness.conversion_regression(
        spark, make_shop_with_users(make_shop, users)
    )
    odds_ratios = dict(collect_sorted_tuples(regression_df, "term", "odds_ratio"))
    coefficients = np.log(
        [odds_ratios[term] for term in ("intercept", "log_price", "high_cohort")]
    )
    assert design_matrix.T @ (
        purchases - 100 / (1 + np.exp(-design_matrix @ coefficients))
    ) == pytest.approx([0, 0, 0], abs=1e-6)
    assert coefficients == pytest.approx([0.5, -0.4, -0.7], abs=0.25)
    assert column(regression_df, "n_observations") == [8_000] * 3


@pytest.mark.parametrize(
    "users",
    [
        [(False, 5, 3, 1), (False, 9, 2, 2)],
        [(False, 5, 3, 1), (False, 9, 2, 2), (True, 7, 4, 0)],
    ],
    ids=["one_cohort", "a_cohort_never_buys"],
)
def test_regression_without_finite_solution_returns_null_odds_ratios(
    spark, make_shop, users
):
    assert (
        column(
            fairness.conversion_regression(
                spark, make_shop_with_users(make_shop, users)
            ),
            "odds_ratio",
        )
        == [None] * 3
    )
