"""Physical plans for a large event log prune columns and avoid unnecessary shuffles."""

import re

import pytest

from fairfunnel.jobs import (
    analysis,
    cleansing,
    fairness,
    quality,
    recommender,
    warehouse,
)


@pytest.fixture(scope="module")
def plan_of(spark, shop):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return (
        lambda job: job(session, shop)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (analysis.daily_volume, {"event_time"}),
        (analysis.funnel_by_tier, {"event_type", "user_id"}),
        (
            fairness.price_exposure_ratio,
            {"event_type", "product_id", "price", "user_id"},
        ),
        (quality.event_gaps, {"event_time", "event_type", "product_id", "user_id"}),
    ],
)
def test_event_log_is_scanned_once_with_column_pruning(plan_of, job, columns):
    (schema,) = re.findall(
        r"ecommerce_events\.parquet.*ReadSchema: struct<(.*)>", plan_of(job)
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "job", [warehouse.category_revenue_rollup, fairness.equal_opportunity]
)
def test_purchase_filter_is_pushed_down_to_scan(plan_of, job):
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,purchase\)", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        analysis.session_funnel,
        cleansing.debounce_events,
        cleansing.dedup_events,
        quality.event_gaps,
        quality.funnel_before_after_dedup,
        recommender.attribute_events_to_models,
    ],
)
def test_non_skewed_keys_require_one_shuffle(plan_of, job):
    assert plan_of(job).count("Exchange hashpartitioning") == 1


def test_duplicate_facts_are_dropped_before_shuffle(plan_of):
    plan = plan_of(warehouse.user_funnel)
    assert re.search(
        r"Exchange hashpartitioning\(event_time.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.enrich_events,
        cleansing.canonicalize_products,
        quality.flag_orphan_events,
    ],
)
def test_broadcast_is_not_forced_for_unbounded_tables(plan_of, job):
    assert "Broadcast" not in plan_of(job)
