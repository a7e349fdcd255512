"""Sampling and fault injection are exact in size, unbiased, and independent of row order and partitioning."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from fairfunnel.jobs import acquisition, drills
from fairfunnel.operators import fairness, sampling
from fairfunnel.operators.enrichment import join_locations
from fairfunnel.plans import draws
from fairfunnel.schemas import ACTION_COLUMNS
from fairfunnel.sources.inputs import InputReader
from tests.tables import (
    timestamp_at,
    count_row_values,
    column,
    collect_dicts,
    make_event,
    create_input_df,
    location,
    read_table,
    collect_sorted_tuples,
)


def assert_counts_within_tolerance(observed, expected):
    """Assert that each count is within five Poisson standard deviations, plus five, of its expected value."""
    for key in observed.keys() | expected.keys():
        assert (
            abs(observed[key] - expected[key]) <= 5 * math.sqrt(expected[key]) + 5
        ), key


def scale_counts(counts, fraction):
    return {key: n * fraction for key, n in counts.items()}


@pytest.mark.parametrize("size", [0, 1, 37, 99, 100, 500])
def test_samples_exact_size_without_replacement(spark, size):
    df = spark.range(100).select(expr("nullif(id % 40, 0)").alias("x"))
    sample_counts = count_row_values(draws.sample_exact(df, 100, size, seed=1))
    assert sample_counts.total() == min(
        size, 100
    ) and sample_counts <= count_row_values(df)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sample_selects_lowest_draws_despite_poor_initial_search_range(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(draws, "SEARCH_MARGIN", 0)
    monkeypatch.setattr(draws, "CELLS_PER_PASS", 4)
    df = spark.range(2_000)
    expected_df = (
        draws.with_sampling_keys(df).orderBy(draws.draw(seed, "sample")).limit(700)
    )
    assert column(draws.sample_exact(df, 2_000, 700, seed), "id") == column(
        expected_df, "id"
    )


def test_duplicate_rows_are_sampled_independently_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(draws, "COPIES_PER_CHUNK", 70)
    df = spark.range(6_000).select(expr("if(id < 2000, -1, id)").alias("x"))
    sample = draws.sample_exact(df, 6_000, 1_500, seed=1).select(col("x") == -1)
    assert_counts_within_tolerance(
        count_row_values(sample), {(True,): 500, (False,): 1_000}
    )
    assert column(draws.with_sampling_keys(df).filter("x = -1"), "_copy") == [
        *range(1, 2_001)
    ]


def test_sample_events_returns_unbiased_25_percent_sample(spark, shop):
    events = read_table(shop, "ecommerce_events")
    sample = collect_dicts(acquisition.sample_events(spark, shop))
    assert len(sample) == len(events) // 4 and count_row_values(
        sample
    ) <= count_row_values(events)
    for group_key in (
        lambda row: row["event_type"],
        lambda row: row["received_at"].date(),
    ):
        assert_counts_within_tolerance(
            Counter(map(group_key, sample)),
            scale_counts(Counter(map(group_key, events)), 0.25),
        )


@pytest.mark.parametrize(
    "drill",
    [
        lambda events, inputs, seed: sampling.inject_replays(events, 0.2, seed),
        lambda events, inputs, seed: sampling.add_defects(events, seed=seed),
        lambda events, inputs, seed: sampling.suppress_steps(
            join_locations(events, inputs.locations), seed=seed
        ),
        lambda events, inputs, seed: sampling.resample_products(
            join_locations(events, inputs.locations), inputs.catalogue, seed
        ),
    ],
    ids=["replays", "defects", "suppression", "exposure"],
)
def test_sampling_depends_on_seed_not_row_order(spark, odd_shop, drill):
    inputs = InputReader(spark, odd_shop)
    shuffled = create_input_df(
        spark, "ecommerce_events", read_table(odd_shop, "ecommerce_events")[::-1]
    ).repartition(7)
    assert (
        count_row_values(drill(inputs.events, inputs, 1))
        == count_row_values(drill(shuffled, inputs, 1))
        != count_row_values(drill(shuffled, inputs, 2))
    )


def test_injected_defects_are_exact_independent_and_preserve_other_columns(
    spark, make_shop
):
    events = [make_event(product_id=i // 3) for i in range(10_000)]
    result = collect_dicts(
        drills.inject_defects(spark, make_shop(ecommerce_events=events))
    )
    expected_counts = {
        "hit_category": 3_000,
        "hit_brand": 1_500,
        "hit_zero": 20,
        "hit_negative": 5,
        "hit_session": 10,
    }
    assert {
        flag: sum(row[flag] for row in result) for flag in expected_counts
    } == expected_counts
    flag_pairs = list(combinations(expected_counts, 2))
    overlaps = {(a, b): sum(row[a] and row[b] for row in result) for a, b in flag_pairs}
    assert_counts_within_tolerance(
        overlaps,
        {
            (a, b): expected_counts[a] * expected_counts[b] / 10_000
            for a, b in flag_pairs
        },
    )
    assert count_row_values(result, "product_id") == count_row_values(
        events, "product_id"
    )
    for row in result:
        injected_values = {
            defect.column: defect.value
            for defect in sampling.DEFECTS
            if row.pop(defect.flag)
        }
        assert row == make_event(product_id=row["product_id"], **injected_values)


def test_audit_detects_injected_suppression(spark, make_shop):
    event_counts = {"view": 2_000, "cart": 1_000, "purchase": 1_000, None: 10}
    events = [
        make_event(user_id=user, event_type=event_type)
        for user in (1, 2)
        for event_type, n in event_counts.items()
        for _ in range(n)
    ]
    shop = make_shop(
        ecommerce_events=events, user_location=[location(1, 0.6), location(2, 0.1)]
    )
    result = drills.suppress_conversions(spark, shop)
    changed_counts = count_row_values(
        result.filter("event_type IS DISTINCT FROM new_event_type"),
        "user_id",
        "event_type",
        "new_event_type",
    )
    assert_counts_within_tolerance(
        changed_counts, {(1, "purchase", "view"): 250, (1, "cart", "view"): 200}
    )
    assert count_row_values(result, *ACTION_COLUMNS) == count_row_values(
        events, *ACTION_COLUMNS
    )
    biased_df = result.withColumn("event_type", col("new_event_type"))
    locations = InputReader(spark, shop).locations
    assert [
        fairness.compute_binary_impact(df, locations).first().passed
        for df in (result, biased_df)
    ] == [True, False]


def test_resampled_products_match_sampling_weights(spark, make_shop):
    prices = [5, 5, 1, 30, 20]
    shop = make_shop(
        ecommerce_events=[
            make_event(user_id=user) for user in range(4) for _ in range(20_000)
        ],
        user_location=[
            location(user, pct_minority)
            for user, pct_minority in enumerate([0.1, 0.3, 0.6, None])
        ],
        product_catalogue=[
            {"product_id": n, "base_price": price}
            for n, price in enumerate([*prices, None])
        ],
    )
    expected, ids_by_price = {}, [2, 0, 1, 4, 3]
    for tier in range(3):
        weights = [math.exp(1.6 * rank / 4 * (0.15 + 0.35 * tier)) for rank in range(5)]
        expected |= {
            (tier, n, prices[n]): 20_000 * w / sum(weights)
            for n, w in zip(ids_by_price, weights, strict=True)
        }
    observed = count_row_values(
        drills.weighted_exposure_sample(spark, shop),
        "tier_index",
        "drawn_product_id",
        "drawn_price",
    )
    assert observed.total() == 60_000
    assert_counts_within_tolerance(observed, expected)


def test_resampling_always_selects_only_product_in_catalogue(spark):
    catalogue = create_input_df(
        spark, "product_catalogue", [{"product_id": 7, "base_price": 3}]
    )
    resampled_df = sampling.resample_products(
        spark.range(30).withColumn("tier_index", col("id") % 3), catalogue
    )
    assert count_row_values(resampled_df, "drawn_product_id") == {(7,): 30}


def test_location_assignment_is_uniform_and_independent_of_other_users(
    spark, make_shop
):
    areas = [{"zip": "01234", "pct_minority": 0}] * 2 + [
        {"zip": "junk", "median_income": 7},
        {},
    ]
    events = [make_event(user_id=user) for user in [*range(4_000), 5, None]]
    all_users_df = acquisition.assign_user_locations(
        spark, make_shop(ecommerce_events=events, zip_reference=areas)
    )
    assert column(all_users_df, "user_id") == [*range(4_000)]
    expected = {
        ("01234", 0, None): 2_000,
        ("junk", None, 7): 1_000,
        (None, None, None): 1_000,
    }
    assert_counts_within_tolerance(
        count_row_values(all_users_df.drop("user_id")), expected
    )
    subset_df = acquisition.assign_user_locations(
        spark, make_shop(ecommerce_events=events[:50], zip_reference=areas[::-1])
    )
    assert collect_sorted_tuples(subset_df) == collect_sorted_tuples(all_users_df)[:50]
