"""Tests that a k-anonymous release (k=10) has maximally split equivalence classes and accounts for every fact row."""

from itertools import combinations
from random import Random

import pytest

from fairfunnel.jobs import fairness
from fairfunnel.operators import anonymity
from fairfunnel.operators.anonymity import BOUNDS, QUASI_IDENTIFIERS
from fairfunnel.operators.constraints import ConstraintError
from fairfunnel.sources.store import Store
from tests.tables import (
    count_row_values,
    column,
    collect_dicts,
    make_event,
    create_input_df,
    location,
    session,
    collect_sorted_tuples,
)


def create_user_locations_df(spark, points):
    rows = [
        location(user_id, share) | {"median_income": income}
        for user_id, (share, income) in enumerate(points)
    ]
    return create_input_df(spark, "user_location", rows)


def generate_random_points():
    rng = Random(9)
    edge_cases = [(0.5, 40_000)] * 200 + [
        (None, 1),
        (0.2, None),
        (-0.5, -(2**31)),
        (9.999, 2**31 - 1),
    ]
    return edge_cases + [
        (rng.randrange(100) / 100, rng.randrange(20, 60) * 1_000) for _ in range(400)
    ]


def test_classes_are_k_anonymous_disjoint_and_maximally_split(spark):
    classes = {}
    for row in collect_dicts(
        anonymity.anonymous_classes(
            create_user_locations_df(spark, generate_random_points())
        )
    ):
        classes.setdefault(row["class_id"], []).append(row)
    assert [row["released"] for row in classes.pop(None)] == [False, False]
    for members in classes.values():
        assert {row["class_size"] for row in members} == {len(members)} and len(
            members
        ) >= 10
        assert len({row["pct_minority"] > 0.5 for row in members}) == 1
        for name in QUASI_IDENTIFIERS:
            values = sorted(row[name] for row in members)
            assert {(row[f"{name}_min"], row[f"{name}_max"]) for row in members} == {
                (values[0], values[-1])
            }
            assert len(values) < 20 or values[9] == values[-10]
    for (a, *_), (b, *_) in combinations(classes.values(), 2):
        assert any(
            a[f"{n}_max"] < b[f"{n}_min"] or b[f"{n}_max"] < a[f"{n}_min"]
            for n in QUASI_IDENTIFIERS
        )


def test_distributed_splitting_matches_single_task_splitting(spark):
    users_df = create_user_locations_df(spark, generate_random_points())
    distributed_df = anonymity.anonymous_classes(
        users_df.repartition(3), k=40, points_per_task=45
    )
    assert count_row_values(distributed_df) == count_row_values(
        anonymity.anonymous_classes(users_df, k=40)
    )


@pytest.mark.parametrize(
    ("n_low", "n_high", "sizes"),
    [(5, 4, {None}), (12, 9, {10, 11}), (10, 13, {10, 13})],
)
def test_cohorts_are_separated_only_if_both_meet_min_class_size(
    spark, n_low, n_high, sizes
):
    points = [
        (0.4 if user_id < n_low else 0.6, user_id) for user_id in range(n_low + n_high)
    ]
    assert (
        set(
            column(
                anonymity.anonymous_classes(create_user_locations_df(spark, points)),
                "class_size",
            )
        )
        == sizes
    )


def test_release_has_no_user_identifiers_and_fact_counts_reconcile(spark, shop, out):
    members_df = fairness.anonymous_audit_release(spark, shop, out)
    store = Store(spark, out)
    release_df, (coverage,) = store.read("audit_release"), collect_dicts(
        store.read("release_coverage")
    )
    metric_columns = release_df.drop("class_id", "class_size", *BOUNDS).columns
    assert all(
        name.startswith("n_") or name.endswith("_amount") for name in metric_columns
    )
    assert set(count_row_values(release_df, "class_id", "class_size")) == set(
        count_row_values(members_df.filter("released"), "class_id", "class_size")
    )
    n_released = sum(
        map(
            sum,
            collect_sorted_tuples(
                release_df, "n_view", "n_cart", "n_remove_from_cart", "n_purchase"
            ),
        )
    )
    assert (
        n_released + coverage["n_facts_withheld"]
        == sum(column(members_df, "n_facts"))
        > n_released
    )
    assert all(
        0 < share < 0.2
        for share in column(store.read("release_detail_lost"), "share_of_range")
    )
    assert all("/restricted/" in file for file in members_df.inputFiles())
    assert column(store.read("audit_log"), "action") == ["JOIN_DEMOGRAPHIC"]


def test_release_with_undersized_class_is_not_published(
    spark, make_shop, out, monkeypatch
):
    original_anonymous_classes = anonymity.anonymous_classes
    monkeypatch.setattr(
        anonymity,
        "anonymous_classes",
        lambda users_df: original_anonymous_classes(users_df, k=2),
    )
    data_dir = make_shop(
        ecommerce_events=[
            make_event(user_id=user_id, user_session=session(user_id))
            for user_id in range(3)
        ],
        user_location=[
            location(user_id, 0.1) | {"median_income": user_id} for user_id in range(3)
        ],
    )
    with pytest.raises(ConstraintError, match="too small"):
        fairness.anonymous_audit_release(spark, data_dir, out)
    assert Store(spark, out).tables() == []
