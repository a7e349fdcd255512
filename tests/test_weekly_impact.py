"""Tests that nightly runs recompute only weeks with changed inputs and match a full evaluation."""

from datetime import timedelta

import pytest

from fairfunnel.jobs.fairness import nightly_fairness_ledger
from fairfunnel.operators.assessment import recommended_facts
from fairfunnel.policy import AS_OF
from fairfunnel.sources.inputs import InputReader
from fairfunnel.warehouse import weekly_impact
from tests.tables import (
    timestamp_at,
    column,
    make_event,
    location,
    recommendation,
    collect_sorted_tuples,
)

NEXT_NIGHT = AS_OF + timedelta(days=1)
LATE_VIEW = make_event(event_time=timestamp_at(60, days=7))
# In each of three weeks, one user per cohort views and purchases a recommended product.
THREE_WEEK_TABLES = {
    "ecommerce_events": [
        make_event(
            user_id=user, event_type=event_type, event_time=timestamp_at(user, days=day)
        )
        for user in (1, 2)
        for event_type in ("view", "purchase")
        for day in (0, 7, 14)
    ],
    "recommendation_log": [recommendation(1), recommendation(2, user_id=2)],
    "user_location": [location(1, 0.9), location(2, 0.1)],
}


def make_tables_with_extra_row(table, row):
    return THREE_WEEK_TABLES | {table: [*THREE_WEEK_TABLES[table], row]}


@pytest.mark.parametrize(
    ("table", "row", "changed"),
    [
        ("ecommerce_events", LATE_VIEW, [False, True, False]),
        ("ecommerce_events", make_event(event_type="cart"), [False, False, False]),
        (
            "recommendation_log",
            recommendation(3, rec_timestamp=timestamp_at(days=8)),
            [False, True, True],
        ),
        ("user_location", location(2, 0.9), [True, True, True]),
    ],
    ids=["late_view", "cart", "late_recommendation", "move"],
)
def test_new_row_changes_digests_of_affected_weeks_only(
    spark, make_shop, table, row, changed
):
    digests_before = weekly_impact.compute_week_digests(
        InputReader(spark, make_shop(**THREE_WEEK_TABLES)), AS_OF
    )
    digests_after = weekly_impact.compute_week_digests(
        InputReader(spark, make_shop(**make_tables_with_extra_row(table, row))),
        NEXT_NIGHT,
    )
    assert [
        digests_before[week] != digests_after[week] for week in sorted(digests_after)
    ] == changed


def test_reuses_results_and_skips_join_for_unchanged_weeks(
    strained, make_shop, out, monkeypatch
):
    nightly_fairness_ledger(strained, make_shop(**THREE_WEEK_TABLES), out)
    join_input_counts = []

    def recommended_facts_spy(events_df, *args):
        join_input_counts.append(events_df.count())
        return recommended_facts(events_df, *args)

    monkeypatch.setattr(weekly_impact, "recommended_facts", recommended_facts_spy)
    shop = make_shop(**make_tables_with_extra_row("ecommerce_events", LATE_VIEW))
    full_evaluation_df = nightly_fairness_ledger(strained, shop, as_of=NEXT_NIGHT)
    assert column(full_evaluation_df, "metric_value") == [0.5, 1.0, 1.0]
    for as_of in (NEXT_NIGHT, NEXT_NIGHT + timedelta(days=1)):
        assert collect_sorted_tuples(
            nightly_fairness_ledger(strained, shop, out, as_of=as_of)
        ) == collect_sorted_tuples(full_evaluation_df)
    assert join_input_counts == [13, 5, 0]
