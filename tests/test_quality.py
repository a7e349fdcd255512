"""The data quality checks detect each injected defect and record it accurately."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from fairfunnel.jobs import maintenance, quality
from fairfunnel.operators.rules import RuleSet, Rule
from fairfunnel.sources.store import Store
from tests.faults import crash_at_commit
from tests.tables import (
    timestamp_at,
    make_account_change,
    column,
    collect_dicts,
    make_event,
    location,
    recommendation,
    session,
    collect_sorted_tuples,
)

ZERO_PRICE_RULE = Rule("free", "Validity", "Low", "price = 0", 0.1)


def test_quality_report_detects_and_ranks_violations_of_every_rule(
    either_session, ten_events, out
):
    issues = quality.data_quality_report(
        either_session, ten_events, out, as_of=datetime(2023, 12, 1, tzinfo=UTC)
    )
    expected = dict.fromkeys(range(1, 15), (1, 10)) | {
        10: (1, 9),
        11: (2, 3),
        12: (1, 3),
        13: (3, 9),
    }
    assert {
        rule_no: (n_violations, n_total)
        for rule_no, n_violations, n_total in collect_sorted_tuples(
            issues, "rule_no", "n_violations", "n_total"
        )
    } == expected
    ranking = [13, 6, 7, 11, 1, 3, 4, 8, 12, 2, 5, 9, 14, 10]
    assert collect_sorted_tuples(issues, "position", "rule_no") == list(
        enumerate(ranking, start=1)
    )
    assert "ratio is 1.000" in issues.filter("rule_no = 13").first().description
    assert Store(either_session, out).notes["rules_per_severity"] == {
        "Critical": 3,
        "High": 5,
        "Medium": 5,
        "Low": 1,
    }
    assert "14 of 14 rules found something" in Path(f"{out}/report.md").read_text()
    (csv_path,) = Path(f"{out}/issues.csv").glob("*.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()] == [
        "rule_no",
        *map(str, ranking),
    ]


def test_events_exactly_one_second_apart_are_not_near_duplicates(
    either_session, make_shop
):
    events = [
        make_event(event_time=timestamp_at(second)) for second in (0, 0, 1, 1.999999)
    ] + [make_event(user_id=None)] * 2
    gaps = quality.event_gaps(
        either_session,
        make_shop(ecommerce_events=[*events, make_event(event_time=None)]),
    )
    expected = [(None, False)] * 4 + [(0.0, True), (0.999999, True), (1.0, False)]
    assert collect_sorted_tuples(gaps, "gap_seconds", "near_duplicate") == expected


def test_events_differing_in_one_column_are_not_exact_duplicates(
    either_session, make_shop
):
    variants = [
        {},
        {"brand": None},
        {"brand": ""},
        {"price": None},
        {"category_code": "acme", "brand": "home.audio"},
    ]
    events = [
        make_event(**variant, received_at=timestamp_at(second))
        for variant in variants
        for second in range(3)
    ]
    stages = quality.funnel_before_after_dedup(
        either_session, make_shop(ecommerce_events=events)
    )
    assert dict(collect_sorted_tuples(stages, "stage", "views")) == {
        "raw": 15,
        "deduplicated": 5,
        "debounced": 1,
    }


def test_invalid_rows_are_published_with_all_violated_constraints(
    spark, make_shop, out
):
    events = [
        make_event(),
        make_event(event_type="click", price=-1),
        make_event(event_type=None),
    ]
    quality.check_constraint_violations(spark, make_shop(ecommerce_events=events), out)
    violations = column(
        Store(spark, out).read("ecommerce_events_offenders"), "broken_constraints"
    )
    assert violations == [["event_not_null"], ["event_type_enum", "price_not_negative"]]


def test_nulls_violate_primary_key_but_not_unique_constraint(spark, make_shop, out):
    shop = make_shop(
        user_location=[location(1, 0)] * 3,
        zip_reference=[{}],
        product_catalogue=[{"product_id": 1}, {"product_id": 2}],
    )
    results = {
        row[0]: row[2:]
        for row in collect_sorted_tuples(
            quality.unique_key_violations(spark, shop, out)
        )
    }
    assert results["user_location"] == (0, 1, 2, False)
    assert results["zip_reference"] == (1, 0, 0, False)
    assert results["product_catalogue"] == (2, 0, 0, True)
    assert collect_sorted_tuples(Store(spark, out).read("user_location_keys")) == [
        (1, 3)
    ]


def test_orphaned_foreign_keys_are_published_with_row_counts(spark, make_shop, out):
    locations = [
        location(1, 0, zip_code) for zip_code in ("01234", "1234", "1234", "", None)
    ]
    shop = make_shop(
        user_location=locations, zip_reference=[{"zip": "01234"}, {"zip": "01234"}, {}]
    )
    assert ("location_zip", 4, 3, 2, False) in collect_sorted_tuples(
        quality.foreign_key_violations(spark, shop, out)
    )
    assert collect_sorted_tuples(Store(spark, out).read("location_zip_missing")) == [
        ("", 1),
        ("1234", 2),
    ]


def test_users_are_grouped_transitively_by_shared_sessions(spark, make_shop):
    user_sessions = [
        (5, session(1)),
        (3, session(1).upper()),
        (3, session(2)),
        (9, session(2)),
        (1, "x"),
        (9, "x"),
    ]
    shop = make_shop(
        ecommerce_events=[
            make_event(user_id=user_id, user_session=session_id)
            for user_id, session_id in user_sessions * 2
        ]
    )
    groups = quality.shared_session_user_groups(spark, shop)
    assert collect_sorted_tuples(groups) == [(3, 3, 3, 2), (5, 3, 3, 1), (9, 3, 3, 1)]


@pytest.mark.parametrize(("n_events", "passed"), [(1_000, True), (999, False)])
def test_rule_threshold_is_inclusive(spark, make_shop, n_events, passed):
    shop = make_shop(
        ecommerce_events=[
            make_event(price=0),
            *[make_event(price=None)] * (n_events - 1),
        ]
    )
    assert collect_sorted_tuples(
        quality.rule_catalogue_gate(spark, shop, rules=[ZERO_PRICE_RULE]),
        "n_violations",
        "passed",
    ) == [(1, passed)]


@pytest.mark.parametrize(
    ("rules", "problem"),
    [
        ([], "no rules"),
        ([ZERO_PRICE_RULE, ZERO_PRICE_RULE], "repeated"),
        ([Rule("a", "Beauty", "Low", "true")], "unknown dimension"),
        ([Rule("a", "Validity", "Dire", "true")], "unknown severity"),
        ([Rule("a", "Validity", "Low", "true", 101)], "no percentage"),
        ([Rule("a", "Validity", "Low", "")], "lacks"),
    ],
)
def test_rejects_invalid_rule_set(rules, problem):
    with pytest.raises(ValueError, match=problem):
        RuleSet(rules)


def test_rule_set_round_trips_through_table(spark):
    assert RuleSet.from_table(RuleSet([ZERO_PRICE_RULE]).to_table(spark)).rules == (
        ZERO_PRICE_RULE,
    )


def test_ledger_resolves_and_reopens_violations_across_crashes_and_reruns(
    spark, make_shop, out
):
    changes = [
        make_account_change(1, 7, timestamp_at(), zip="123"),
        make_account_change(
            2, 7, timestamp_at(1), zip="01234", received_at=timestamp_at(days=2)
        ),
        make_account_change(3, 7, timestamp_at(days=3), zip="junk"),
    ]
    shop = make_shop(account_changes=changes)
    runs = [timestamp_at(days=day) for day in (1, 2, 3)]
    with crash_at_commit(1):
        quality.violation_ledger(spark, shop, out, runs=runs)
    ledger = quality.violation_ledger(spark, shop, out, runs=runs)
    expected = [
        ("zip5_format", 7, timestamp_at(days=1), timestamp_at(days=2)),
        ("zip5_format", 7, timestamp_at(days=3), None),
    ]
    assert collect_sorted_tuples(ledger.drop("violation_id")) == expected
    assert len({row["violation_id"] for row in collect_dicts(ledger)}) == 2
    assert collect_sorted_tuples(
        quality.violation_ledger(spark, shop, out, runs=runs[1:])
    ) == collect_sorted_tuples(ledger)


def test_cross_table_ledger_opens_and_resolves_violations(spark, make_shop, out):
    shop = make_shop(
        ecommerce_events=[
            make_event(user_id=7),
            make_event(user_id=7, brand=None),
            make_event(
                user_session=session(2), user_id=None, received_at=timestamp_at(days=2)
            ),
        ],
        account_changes=[make_account_change(1, 7, timestamp_at(days=2), zip="junk")],
        recommendation_log=[
            recommendation(5, session_uuid=session(2).upper()),
            recommendation(6, rank=201),
        ]
        * 2,
    )
    first_run, second_run = runs = [timestamp_at(days=1), timestamp_at(days=2)]
    quality.violation_ledger(spark, shop, out, runs=runs)
    event_key = f"1733097600000000|{session(1)}|1|view"
    for _ in range(2):
        assert collect_sorted_tuples(
            quality.cross_table_violation_ledger(spark, shop, out, runs=runs).drop(
                "violation_id"
            )
        ) == [
            ("null_brand", "ecommerce_events", event_key, first_run, None),
            ("rank_range", "recommendation_log", "6", first_run, None),
            ("unknown_session", "recommendation_log", "5", first_run, second_run),
            ("unknown_user", "ecommerce_events", event_key, first_run, second_run),
        ]
    assert collect_sorted_tuples(
        quality.violation_ledger(spark, shop, out, runs=runs), "user_id", "resolved_at"
    ) == [(7, None)]
    assert all(column(maintenance.warehouse_integrity(spark, out), "passed"))


def test_adding_table_to_ledger_requires_only_a_rule(spark, make_shop):
    rule = Rule(
        "short_zip",
        "Validity",
        "Low",
        "zip RLIKE '^[0-9]{3}$'",
        table_name="zip_reference",
        row_key="city",
    )
    shop = make_shop(
        zip_reference=[
            {"zip": "501", "city": "Exampleton"},
            {"zip": "90210", "city": "Sampleville"},
        ]
    )
    ledger = quality.cross_table_violation_ledger(
        spark, shop, rules=[rule], runs=[timestamp_at()]
    )
    assert collect_sorted_tuples(ledger, "table_name", "row_pk") == [
        ("zip_reference", "Exampleton")
    ]
