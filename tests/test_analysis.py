"""Tests for profiling, funnels and price exposure against hand-computed or brute-force results."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pytest

from fairfunnel.functions.cohorts import HIGH_TIER, LOW_TIER, MID_TIER
from fairfunnel.jobs import analysis
from fairfunnel.operators import enrichment, fairness, funnels, profiling
from fairfunnel.plans.frames import literal_frame
from fairfunnel.schemas import EVENT_COLUMNS
from fairfunnel.sources.inputs import InputReader
from tests.tables import (
    timestamp_at,
    column,
    collect_dicts,
    make_event,
    location,
    read_table,
    collect_sorted_tuples,
)


def test_eda_report_from_csv_files(spark, ten_events, out):
    segments_df = analysis.eda_report(spark, ten_events, out)
    assert collect_sorted_tuples(segments_df) == [
        ("all", 6, 1, 2, 0.1667, 2.0, 0.3333, 6, 22.33, 10.0, 0.0, False),
        (HIGH_TIER, 2, 1, 0, 0.5, 0.0, 0.0, 2, 49.5, 49.5, 0.0, False),
        (LOW_TIER, 3, 0, 1, 0.0, None, 0.3333, 3, 10.0, 10.0, 0.0, False),
        (MID_TIER, 1, 0, 1, 0.0, None, 1.0, 1, 5.0, 5.0, 0.0, False),
    ]
    report_dir = Path(str(InputReader(spark, out).folder))
    metrics = json.loads((report_dir / "metrics.json").read_text())
    assert metrics["overview"] == {"n_events": 10, "n_users": 4, "n_products": 3}
    assert [len(profile["columns"]) for profile in metrics["profiles"].values()] == [
        10,
        4,
    ]
    assert [tier["segment"] for tier in metrics["tier_funnels"]] == [
        LOW_TIER,
        MID_TIER,
        HIGH_TIER,
    ]
    assert (
        metrics["funnel"]["views"],
        metrics["exposure"][2]["median_price"],
        metrics["di_ratio"],
    ) == (6, 49.5, 0)
    assert (
        "falls short of the four-fifths threshold"
        in (report_dir / "summary.md").read_text()
    )
    charts = {
        path.parent.stem: path.read_text().splitlines()
        for path in report_dir.glob("charts/*/*.csv")
    }
    assert charts.keys() == {
        "funnel",
        "price_histogram",
        "tier_conversion",
        "daily_volume",
    }
    assert charts["funnel"] == ["step,n_events", "views,6", "carts,1", "purchases,2"]
    assert (
        f"{LOW_TIER},0.3333" in charts["tier_conversion"]
        and "2023-11-02,0" in charts["daily_volume"]
    )


def test_rounded_and_unrounded_rates_give_different_ratios(spark):
    counts = [(LOW_TIER, 236_986, 7_555, 3_781), (HIGH_TIER, 240_295, 6_106, 2_916)]
    tiers_df = literal_frame(
        spark,
        counts,
        "minority_tier string, views bigint, carts bigint, purchases bigint",
    )
    rounded_df = fairness.with_tier_impact(funnels.with_conversion_rates(tiers_df))
    assert collect_sorted_tuples(
        rounded_df, "view_to_cart", "view_to_purchase", "di_ratio"
    ) == [
        (0.0254, 0.0121, 0.756),
        (0.0319, 0.016, 0.756),
    ]
    schema = "views_high bigint, purchases_high bigint, views_low bigint, purchases_low bigint"
    exact_df = fairness.with_impact_verdict(
        literal_frame(spark, [(240_295, 2_916, 236_986, 3_781)], schema)
    )
    assert collect_sorted_tuples(exact_df, "di_ratio", "shortfall_pct", "passed") == [
        (0.761, 24.0, False)
    ]


def test_daily_volume_fills_missing_days_with_zero(spark, ten_events):
    volumes = [
        n for _, n in collect_sorted_tuples(analysis.daily_volume(spark, ten_events))
    ]
    assert volumes == [4, 0, 4, *[0] * 27, 1]


def test_select_events_filters_by_type_tier_and_non_null_columns(spark, ten_events):
    inputs = InputReader(spark, ten_events)
    enriched_df = enrichment.join_locations(inputs.events, inputs.locations)
    options = {
        "event_type": "view",
        "tier": LOW_TIER,
        "not_null": ["category_code"],
        "columns": ["zip"],
    }
    assert (
        collect_sorted_tuples(enrichment.select_events(enriched_df, **options))
        == [("00501",)] * 2
    )


def test_session_funnel_counts_steps_only_in_order(either_session, make_shop):
    steps_by_session = {
        "a": [("purchase", 0), ("cart", 1), ("view", 2), ("remove_from_cart", 3)],
        "b": [("view", 1), ("cart", 1), ("purchase", 1)],
        "C": [("view", 0), ("purchase", 1)],
        "c": [("cart", 2)],
        "d": [("cart", 0)],
        "": [("view", 0)],
    }
    events = [
        make_event(
            user_session=session_id,
            event_type=event_type,
            event_time=timestamp_at(seconds),
        )
        for session_id, steps in steps_by_session.items()
        for event_type, seconds in steps
    ]
    assert collect_sorted_tuples(
        analysis.session_funnel(either_session, make_shop(ecommerce_events=events))
    ) == [
        ("a", timestamp_at(2), None, None, "view", True),
        ("b", timestamp_at(1), timestamp_at(1), timestamp_at(1), "purchase", False),
        ("c", timestamp_at(0), timestamp_at(2), None, "cart", False),
        ("d", None, None, None, "none", False),
    ]


def test_price_histogram_matches_numpy_and_widens_single_value_range(spark, make_shop):
    prices = np.array(
        [-5, 0, *Random(1).choices(range(1, 242), k=500), 1, 241, *[9_000] * 9]
    )
    events = [make_event(price=int(price)) for price in prices] + [
        make_event(user_id=2, price=price) for price in (7, 7, 8)
    ]
    data_dir = make_shop(
        ecommerce_events=events, user_location=[location(1, 0.3), location(2, 0.7)]
    )
    bins = collect_sorted_tuples(analysis.price_histogram(spark, data_dir))
    high_tier_bins = bins[:60]
    low_tier_bins = bins[60:]
    density, edges = np.histogram(
        prices[(prices > 0) & (prices < np.quantile(prices, 0.99))], 60, density=True
    )
    np.testing.assert_allclose(
        [(row[2], row[3], row[5]) for row in low_tier_bins],
        np.c_[edges[:-1], edges[1:], density],
    )
    assert (high_tier_bins[0][2], high_tier_bins[-1][3], high_tier_bins[30][4]) == (
        6.5,
        7.5,
        2,
    )


def test_approx_quantiles_stay_within_error_bound_with_duplicate_locations(
    spark, make_shop
):
    rng = Random(2)
    shares_by_user = {1: [0.1], 2: [0.1, 0.1, 0.1, 0.9], 3: [0.9, None], 4: [0.5]}
    views = [
        (user_id, rng.randrange(-100, 20_000 * user_id) / 100)
        for user_id in rng.choices([1, 2, 3], k=60_000)
    ]
    events = [
        make_event(user_id=user_id, price=price)
        for user_id, price in [*views, (4, 3.0), (4, None), (9, 1.0)]
    ]
    locations = [
        location(user_id, share)
        for user_id, shares in shares_by_user.items()
        for share in shares
    ]
    estimates_df = analysis.exposure_quantiles_approx(
        spark, make_shop(ecommerce_events=events, user_location=locations)
    )
    prices_by_tier = {
        tier: sorted(
            price
            for user_id, price in [*views, (4, 3.0)]
            for _ in range(shares_by_user[user_id].count(share))
        )
        for tier, share in {LOW_TIER: 0.1, MID_TIER: 0.5, HIGH_TIER: 0.9}.items()
    }
    assert estimates_df.count() == 18
    for tier, percentile, n_views, estimate in collect_sorted_tuples(estimates_df):
        lower_rank = bisect_left(prices_by_tier[tier], float(estimate))
        upper_rank = bisect_right(prices_by_tier[tier], float(estimate))
        assert n_views == len(prices_by_tier[tier]) and lower_rank < upper_rank
        assert (
            lower_rank - 1 - n_views / 1_000
            <= percentile / 100 * n_views
            <= upper_rank + 1 + n_views / 1_000
        )


@pytest.mark.parametrize("data", ["shop", "odd_shop"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_period = defaultdict(list)
    for row in read_table(data_dir, "ecommerce_events"):
        day = row["received_at"].date()
        for period in ("all", str(day - timedelta(days=day.weekday()))):
            rows_by_period[period].append(row)
    estimates = collect_sorted_tuples(analysis.profile_distinct_approx(spark, data_dir))
    assert len(estimates) == len(rows_by_period) * len(EVENT_COLUMNS)
    for period, column_name, n_rows, n_null, estimate in estimates:
        values = [row[column_name] for row in rows_by_period[period]]
        assert (n_rows, n_null) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_profiling_handles_edge_case_column_names_and_values(spark):
    rows = [(1.5, None, 2**63 - 1), (float("nan"), None, 2**63 - 1), (2.0, None, None)]
    df = literal_frame(spark, rows, "`a.b` double, value string, count bigint")
    assert collect_sorted_tuples(
        profiling.profile_tables({"odd": df}).drop("table_name")
    ) == [
        ("a.b", "double", 3, 1, 33.33, 2, 1.5, 2.0, 1.75),
        ("count", "bigint", 3, 1, 33.33, 1, 2.0**63, 2.0**63, 2.0**63),
        ("value", "string", 3, 3, 100.0, 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("prices", "ranks"), [([9, 2, 2, None], [1.0, 0.0, 0.5]), ([4], [0.0])]
)
def test_price_ranks_break_ties_by_id(spark, make_shop, prices, ranks):
    catalogue = [
        {"product_id": product_id, "base_price": price}
        for product_id, price in enumerate(prices)
    ]
    ranked_df = analysis.product_price_rank(
        spark, make_shop(product_catalogue=catalogue)
    )
    assert [rank for _, _, rank in collect_sorted_tuples(ranked_df)] == ranks


def test_value_counts_break_ties_by_code_point(spark, make_shop):
    events = [
        make_event(brand=brand) for brand in ["😀", "ｚ", "a", "B", "", None, "z", "z"]
    ]
    brands_df = analysis.event_value_counts(
        spark, make_shop(ecommerce_events=events)
    ).filter("column_name = 'brand'")
    assert [row["value"] for row in collect_dicts(brands_df.orderBy("position"))] == [
        "z",
        "",
        "B",
        "a",
        "ｚ",
        "😀",
    ]
    assert column(brands_df, "position") == [1, 2, 3, 4, 5, 6]
