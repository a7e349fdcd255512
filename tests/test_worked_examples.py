"""Tests on small datasets with expected results computed by hand, independently of the jobs' SQL."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from fairfunnel.jobs import (
    acquisition,
    cleansing,
    fairness,
    governance,
    quality,
    recommender,
    warehouse,
)
from tests.tables import (
    timestamp_at,
    make_account_change,
    make_event,
    location,
    model,
    recommendation,
    session,
    make_feature_snapshots,
    collect_sorted_tuples,
)

WEEK = date(2024, 12, 2)
HIGH, LOW, UNLOCATED = 1, 2, 3
COHORTS = [
    location(HIGH, 0.2),
    location(HIGH, 0.501),
    location(LOW, 0.5),
    location(None, 0.9),
]
CENSUS_HEADER = [
    "B03003_003E",
    "B02001_003E",
    "B02001_002E",
    "B19013_001E",
    "B01003_001E",
    "zip code tabulation area",
]


def make_response(response_id, feed, body, status=200):
    metadata = {
        "response_id": response_id,
        "feed": feed,
        "data_year": 2024,
        "fetched_at": timestamp_at(response_id),
    }
    return metadata | {"http_status": status, "body": json.dumps(body)}


def make_complaints_response(response_id, *sources):
    return make_response(
        response_id,
        "complaints",
        {"hits": {"hits": [{"_source": source} for source in sources]}},
    )


def make_crosswalk_response(response_id, *results):
    return make_response(response_id, "crosswalk", {"data": {"results": results}})


def make_product(product_id, **values):
    return {"product_id": product_id, **values}


def make_purchase(**values):
    return make_event(event_type="purchase", **values)


def test_flatten_complaints_preserves_positions_and_raw_values(spark, make_shop):
    responses = [
        make_complaints_response(
            1, {"complaint_id": "7", "zip_code": " 242XX"}, None, {"complaint_id": "7"}
        )
    ]
    responses.append(responses[0] | {"response_id": 2, "http_status": 500})
    flattened_df = acquisition.flatten_complaints(
        spark, make_shop(api_responses=responses)
    )
    assert collect_sorted_tuples(
        flattened_df, "response_id", "position", "complaint_id", "zip_code"
    ) == [(1, 1, "7", " 242XX"), (1, 3, "7", None)]


def test_flatten_crosswalk_returns_one_row_per_zip_and_county(spark, make_shop):
    response = make_crosswalk_response(
        1,
        {"zip": "00501", "geoid": "01", "res_ratio": 0.25, "state": "ZZ"},
        {"zip": "00501", "geoid": "02"},
    )
    assert collect_sorted_tuples(
        acquisition.flatten_crosswalk(spark, make_shop(api_responses=[response]))
    ) == [
        (1, 1, 2024, "00501", "01", None, "ZZ", 0.25),
        (1, 2, 2024, "00501", "02", None, None, None),
    ]


def test_county_enrichment_assigns_zip_to_county_with_largest_share(spark, make_shop):
    shares = [("00501", "A", 0.3), ("00501", "B", 0.7), ("00502", "C", 1)]
    responses = [
        make_crosswalk_response(1, {"zip": "00501", "geoid": "outdated"}),
        make_crosswalk_response(
            2,
            *(
                {"zip": code, "geoid": county, "res_ratio": share}
                for code, county, share in shares
            ),
        ),
        make_complaints_response(
            3,
            *(
                {"complaint_id": complaint_id, "zip_code": "00501"}
                for complaint_id in "112"
            ),
        ),
    ]
    locations = [location(1, 0, "501"), location(1, 0, "00502")]
    shop = make_shop(
        api_responses=responses,
        user_location=locations,
        ecommerce_events=[make_event(), make_event(), make_purchase()],
    )
    assert collect_sorted_tuples(acquisition.county_enrichment(spark, shop)) == [
        ("B", 1, 1, 2, 1, 2),
        ("C", 1, 0, 0, 0, 0),
    ]


def test_events_without_user_location_are_flagged_as_orphans(spark, make_shop):
    shop = make_shop(
        user_location=COHORTS,
        ecommerce_events=[make_event(user_id=user) for user in (HIGH, UNLOCATED, None)],
    )
    flagged = collect_sorted_tuples(
        quality.flag_orphan_events(spark, shop), "user_id", "is_orphan"
    )
    assert flagged == [(None, True), (HIGH, False), (UNLOCATED, True)]
    assert collect_sorted_tuples(
        quality.orphan_events(spark, shop), "user_id", "brand"
    ) == [(None, "acme"), (UNLOCATED, "acme")]


def test_catalogue_overrides_event_attributes(spark, make_shop):
    catalogue = [
        make_product(
            1,
            brand="old",
            brand_override="new",
            category_code="a.b",
            category_id=5,
            base_price=9,
        ),
        make_product(2, category_code="Bad"),
    ]
    shop = make_shop(
        product_catalogue=catalogue,
        ecommerce_events=[
            make_event(product_id=product_id) for product_id in (1, 2, 3)
        ],
    )
    canonical_df = cleansing.canonicalize_products(spark, shop)
    assert collect_sorted_tuples(
        canonical_df, "product_id", *canonical_df.columns[6:]
    ) == [
        (1, True, 5, "a.b", "new", False, 9),
        (2, True, None, "unmapped", None, True, None),
        (3, False, None, "unmapped", None, False, None),
    ]


def test_category_codes_missing_from_taxonomy_are_queued_for_curation(spark, make_shop):
    events = [make_event(category_code=code) for code in ("a.b.c", "a", None, "A.b")]
    events += [
        make_event(
            category_code="a.x", event_time=timestamp_at(n), product_id=product_id
        )
        for n, product_id in enumerate([1, 1, 2, None])
    ]
    shop = make_shop(
        product_catalogue=[make_product(1, category_code="a.b.c")],
        ecommerce_events=events,
    )
    queue = collect_sorted_tuples(cleansing.taxonomy_curation_queue(spark, shop))
    assert queue == [
        ("A.b", False, 1, 1, timestamp_at(), timestamp_at()),
        ("a.x", True, 4, 2, timestamp_at(), timestamp_at(3)),
    ]


def test_attribute_conflicts_are_reported_with_time_ranges(spark, make_shop):
    events = [
        make_event(brand=brand, event_time=timestamp_at(n))
        for n, brand in enumerate(["acme", "Acme", "acme", None])
    ]
    conflicts_df = quality.product_attribute_conflicts(
        spark, make_shop(ecommerce_events=[*events, make_event(product_id=2)])
    )
    assert collect_sorted_tuples(conflicts_df) == [
        (1, "brand", "Acme", 1, timestamp_at(1), timestamp_at(1), 2),
        (1, "brand", "acme", 2, timestamp_at(), timestamp_at(2), 2),
    ]


def test_highest_price_per_timestamp_is_effective_until_next_change(spark, make_shop):
    observed_prices = [(0, -1), (1, 10), (2, 10), (3, 7), (3, 8), (4, None), (5, 10)]
    events = [
        make_event(event_time=timestamp_at(second), price=price)
        for second, price in observed_prices
    ]
    shop = make_shop(
        ecommerce_events=events, product_catalogue=[make_product(1, base_price=10)]
    )
    history = collect_sorted_tuples(
        warehouse.build_price_history(spark, shop),
        "valid_from",
        "valid_to",
        "price",
        "list_price",
    )
    assert history == [
        (timestamp_at(1), timestamp_at(3), 10, None),
        (timestamp_at(3), timestamp_at(5), 8, 10),
        (timestamp_at(5), None, 10, None),
    ]
    assert collect_sorted_tuples(
        warehouse.reconcile_prices(spark, shop),
        "event_time",
        "price",
        "price_in_force",
        "status",
        "on_sale",
    ) == [
        (timestamp_at(0), -1, None, "no_history", None),
        (timestamp_at(1), 10, 10, "match", False),
        (timestamp_at(2), 10, 10, "match", False),
        (timestamp_at(3), 7, 8, "mismatch", True),
        (timestamp_at(3), 8, 8, "match", True),
        (timestamp_at(4), None, 8, "mismatch", True),
        (timestamp_at(5), 10, 10, "match", False),
    ]


def test_revenue_rolls_up_to_all_ancestor_categories(spark, make_shop):
    events = [
        make_purchase(),
        make_purchase(),
        make_purchase(product_id=2, price=5),
        make_purchase(product_id=3, price=1),
        make_event(),
    ]
    catalogue = [
        make_product(1, category_code="a.b"),
        make_product(2, category_code="a.c"),
    ]
    rollup_df = warehouse.category_revenue_rollup(
        spark, make_shop(ecommerce_events=events, product_catalogue=catalogue)
    )
    assert collect_sorted_tuples(rollup_df) == [
        ("(all)", 0, 3, 16),
        ("a", 1, 2, 15),
        ("a.b", 2, 1, 10),
        ("a.c", 2, 1, 5),
        ("unmapped", 1, 1, 1),
    ]


def test_session_is_assigned_to_lowest_user_id_at_earliest_timestamp(spark, make_shop):
    events = [
        make_event(user_id=5),
        make_event(user_id=4, product_id=2),
        make_event(user_id=3, received_at=timestamp_at(9)),
    ]
    events += [
        make_event(event_time=timestamp_at(days=3), user_session=session(1).upper()),
        make_event(event_time=timestamp_at(-1), price=-1),
    ]
    assert collect_sorted_tuples(
        warehouse.build_sessions(spark, make_shop(ecommerce_events=events))
    ) == [(session(1), 4, timestamp_at(), timestamp_at(days=3), 3, 3)]


def test_dim_zip_pads_codes_and_keeps_first_city_alphabetically(spark, make_shop):
    rows = [
        ("501", "Bton", "AA"),
        (" 00501-1234 ", "Aton", "ZZ"),
        ("123456", "Cton", "ZZ"),
        ("90210", "Dton", "Z"),
    ]
    shop = make_shop(
        zip_reference=[
            {"zip": code, "city": city, "state_code": state}
            for code, city, state in rows
        ]
    )
    assert collect_sorted_tuples(warehouse.build_dim_zip(spark, shop)) == [
        ("00501", "Aton", "ZZ")
    ]


def test_census_profile_uses_latest_response_and_rounds_shares_half_up(
    spark, make_shop
):
    older_response = make_response(
        1, "census", [CENSUS_HEADER, ["1", "1", "1", "1", "9", "99999"]]
    )
    latest_response = make_response(
        2,
        "census",
        [
            CENSUS_HEADER,
            ["801", "1", "400", "-666", "800", "00501"],
            ["0"] * 5 + ["00501"],
        ],
    )
    profile_df = warehouse.build_census_profile(
        spark, make_shop(api_responses=[older_response, latest_response])
    )
    assert collect_sorted_tuples(profile_df) == [
        ("00501", 2024, 800, None, 50, Decimal("0.13"), None)
    ]


def test_census_cohorts_exclude_unmatched_users(spark, make_shop):
    areas = [
        ["30", "21", "0", "1", "100", "00001"],
        ["30", "20", "0", "1", "100", "00002"],
    ]
    views = [
        make_event(user_id=user, event_time=timestamp_at(n))
        for n, user in enumerate([HIGH] * 4 + [LOW] * 2 + [UNLOCATED])
    ]
    shop = make_shop(
        api_responses=[make_response(1, "census", [CENSUS_HEADER, *areas])],
        account_changes=[
            make_account_change(user, user, timestamp_at(), zip=f"00{user}")
            for user in (HIGH, LOW, UNLOCATED)
        ],
        ecommerce_events=views
        + [make_purchase(user_id=user, product_id=user) for user in (HIGH, LOW, LOW)],
    )
    assert collect_sorted_tuples(fairness.census_disparate_impact(spark, shop)) == [
        (WEEK, 4, 1, 2, 1, 0.5)
    ]


def test_events_are_attributed_to_user_address_as_of_event_time(spark, make_shop):
    address_changes = [
        make_account_change(1, 1, timestamp_at(10), zip="501"),
        make_account_change(2, 1, timestamp_at(20), zip="502"),
        make_account_change(3, 1, timestamp_at(25), zip="junk"),
    ]
    events = [
        make_event(),
        make_event(event_time=timestamp_at(10)),
        make_purchase(event_time=timestamp_at(19)),
        make_event(event_type="cart", event_time=timestamp_at(30)),
    ]
    funnels_df = fairness.funnel_by_address_at_event(
        spark, make_shop(account_changes=address_changes, ecommerce_events=events)
    )
    assert collect_sorted_tuples(funnels_df) == [
        ("00501", 2, 1, 1, 0, 1, 2),
        ("00502", 1, 1, 0, 1, 0, 0),
    ]


@pytest.fixture
def viewed_prices(make_shop):
    views = [
        (HIGH, 1, 30),
        (HIGH, 1, 30),
        (HIGH, 2, 0),
        (LOW, 1, 10),
        (LOW, 1, 30),
        (UNLOCATED, 1, 99),
    ]
    events = [
        make_event(user_id=user, product_id=product_id, price=price)
        for user, product_id, price in views
    ]
    events += [
        make_purchase(user_id=HIGH, price=30),
        make_purchase(user_id=LOW, price=20),
    ]
    return make_shop(
        ecommerce_events=events,
        user_location=COHORTS,
        product_catalogue=[make_product(1, category_code="a.b")],
    )


def test_mean_viewed_prices_are_compared_overall_and_per_category(spark, viewed_prices):
    assert collect_sorted_tuples(
        fairness.price_exposure_ratio(spark, viewed_prices)
    ) == [
        ("(all)", 3, 2, 20, 20, 1),
        ("a", 2, 2, 30, 20, 1.5),
        ("unmapped", 1, 0, 0, None, None),
    ]


def test_kl_divergence_sums_bins_where_cohorts_differ(spark, viewed_prices):
    expected_divergence = 3 / 62 * math.log(3 / 2) + 1 / 62 * math.log(1 / 2)
    assert collect_sorted_tuples(
        fairness.exposure_kl_divergence(spark, viewed_prices)
    ) == [(WEEK, 2, 2, pytest.approx(expected_divergence))]


def test_duplicate_cut_points_each_increment_price_band(spark, viewed_prices):
    bands = collect_sorted_tuples(
        fairness.conversion_by_price_band(spark, viewed_prices)
    )
    assert bands == [(1, 10, 10, 0, 0, 1, 0, None), (3, 20, 30, 2, 1, 1, 1, 0.5)]


def test_equal_opportunity_counts_only_recommendations_before_first_purchase(
    spark, make_shop
):
    purchases = [
        (HIGH, 1, 1),
        (HIGH, 2, 0),
        (HIGH, 2, 9),
        (LOW, 1, 1),
        (UNLOCATED, 1, 1),
    ]
    shop = make_shop(
        ecommerce_events=[
            make_purchase(
                user_id=user, product_id=product_id, event_time=timestamp_at(second)
            )
            for user, product_id, second in purchases
        ],
        recommendation_log=[
            recommendation(n, user_id=user, product_id=product_id)
            for n, (user, product_id, _) in enumerate(purchases)
        ],
        user_location=COHORTS,
    )
    assert collect_sorted_tuples(fairness.equal_opportunity(spark, shop)) == [
        (2, 1, 1, 1, 0.5)
    ]


def test_recommended_list_prices_are_compared_per_model(spark, make_shop):
    user_product_pairs = [
        (HIGH, 10),
        (HIGH, 20),
        (HIGH, 60),
        (LOW, 10),
        (LOW, 20),
        (LOW, 404),
    ]
    shop = make_shop(
        recommendation_log=[
            recommendation(n, user_id=user, product_id=product_id)
            for n, (user, product_id) in enumerate(user_product_pairs)
        ]
        * 2,
        product_catalogue=[
            make_product(price, base_price=price) for price in (10, 20, 60)
        ],
        user_location=COHORTS,
    )
    assert collect_sorted_tuples(fairness.recommended_price_exposure(spark, shop)) == [
        (1, 3, 2, 30, 15, 20, 15, 2)
    ]


def test_provenance_reports_latest_feature_values_and_whether_model_was_live(
    spark, make_shop
):
    shop = make_shop(
        recommendation_log=[
            recommendation(1),
            recommendation(2, rec_timestamp=timestamp_at(5)),
            recommendation(3, model_version_id=9),
        ]
        * 2,
        feature_log=make_feature_snapshots(
            [(1, "a", "1"), (1, "Z", "2"), (1, "a", None), (4, "a", "3")]
        ),
        model_versions=[model(1, timestamp_at(), timestamp_at(5))],
    )
    provenance_df = recommender.recommendation_provenance(spark, shop)
    assert collect_sorted_tuples(
        provenance_df, "rec_id", *provenance_df.columns[-4:]
    ) == [
        (1, "v1", True, ["Z", "a"], ["2", None]),
        (2, "v1", False, [], []),
        (3, None, False, [], []),
    ]


def test_feature_correlated_with_minority_share_is_flagged_as_proxy(spark, make_shop):
    values_by_feature = {
        "postage": ["3", "2", "1"],
        "hour": ["1", "5", "1"],
        "flag": ["1", "1", "x"],
        "ZIP3": ["1", "2", "3"],
    }
    shop = make_shop(
        recommendation_log=[recommendation(user, user_id=user) for user in range(3)],
        feature_log=make_feature_snapshots(
            (user, name, value)
            for name, values in values_by_feature.items()
            for user, value in enumerate(values)
        ),
        user_location=[location(user, user / 4) for user in range(3)],
    )
    assert collect_sorted_tuples(recommender.geo_proxy_features(spark, shop)) == [
        (1, "flag", 2, None, False),
        (1, "hour", 3, pytest.approx(0), False),
        (1, "postage", 3, pytest.approx(-1), True),
    ]


def test_current_consent_uses_latest_record_excluding_future_timestamps(
    spark, make_shop
):
    consent_records = [
        (9, True, timestamp_at()),
        (2, False, timestamp_at(5)),
        (1, True, timestamp_at(5)),
        (3, True, timestamp_at(days=99)),
    ]
    log = [
        {
            "consent_id": n,
            "user_id": 1,
            "consent_type": "x",
            "granted": granted,
            "ts": ts,
        }
        for n, granted, ts in consent_records
    ]
    assert collect_sorted_tuples(
        governance.current_consent(spark, make_shop(consent_log=log))
    ) == [(1, "x", False, timestamp_at(5), None, 2)]


def test_audit_review_sums_only_integer_row_counts_from_valid_payloads(
    spark, make_shop
):
    payloads = [
        '{"rows": 5}',
        '{"rows": 2}',
        '{"rows": "9"}',
        '{"rows": 1.5}',
        '{"rows":5},"x":1',
        '[{"rows": 3}]',
        None,
    ]
    entry = {
        "actor": "svc_recommender",
        "action": "JOIN_DEMOGRAPHIC",
        "object_type": "table",
        "ts": timestamp_at(days=6),
    }
    log = [
        entry | {"event_id": n, "object_id": str(n % 2), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    review_df = governance.audit_weekly_review(spark, make_shop(audit_log=log))
    assert collect_sorted_tuples(review_df) == [
        (WEEK, "svc_recommender", "JOIN_DEMOGRAPHIC", "table", 7, 2, 7, True)
    ]
