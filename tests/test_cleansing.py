"""Tests that each cleansing step removes or repairs only the intended records."""

from datetime import timedelta

import pytest

from fairfunnel.jobs import cleansing as jobs
from fairfunnel.operators import cleansing
from fairfunnel.policy import AS_OF
from fairfunnel.sources.store import Store
from tests.tables import (
    timestamp_at,
    count_row_values,
    column,
    make_event,
    create_input_df,
    session,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_quarantine_preserves_all_rows_and_rejection_reasons(
    spark, make_shop, out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(cleansing, "MAX_BROADCAST_KEYS", broadcast_limit)
    max_event_time = AS_OF + timedelta(minutes=5)
    accepted = [
        make_event(event_time=max_event_time),
        make_event(price=0, product_id=2),
        make_event(user_session=session(1).upper()),
    ]
    rejected = {
        "future_time": make_event(
            event_time=max_event_time + timedelta(microseconds=1)
        ),
        "zero_price": make_event(price=0),
        "missing_field,zero_price": make_event(price=0, product_id=None),
        "bad_session,bad_type,negative_price": make_event(
            user_session="", event_type="View", price=-1
        ),
        "bad_session,bad_type,missing_field": {"received_at": timestamp_at()},
    }
    catalogue = [
        {"product_id": 1, "free_tier": False},
        {"product_id": 2, "free_tier": True},
    ]
    shop = make_shop(
        ecommerce_events=[*accepted, *rejected.values()], product_catalogue=catalogue
    )
    jobs.quarantine_events(spark, shop, out)
    assert count_row_values(
        Store(spark, out).read(cleansing.ACCEPTED)
    ) == count_row_values(accepted)
    assert column(Store(spark, out).read(cleansing.REJECTED), "reasons") == sorted(
        rejected
    )


def test_backfill_fills_only_null_codes_from_valid_codes(spark):
    codes = [
        (1, "b.b"),
        (1, "a.a"),
        (1, "BAD"),
        (1, "BAD"),
        (1, None),
        (2, None),
        (None, "c.c"),
        (None, None),
    ]
    events_df = create_input_df(
        spark,
        "ecommerce_events",
        [make_event(category_id=key, category_code=code) for key, code in codes],
    )
    filled_df = cleansing.backfill_codes(events_df).filter("origin != 'source'")
    expected = [
        (None, "unmapped", "unmapped"),
        (1, "a.a", "backfilled"),
        (2, "unmapped", "unmapped"),
    ]
    assert (
        collect_sorted_tuples(filled_df, "category_id", "category_code", "origin")
        == expected
    )
    dimension_df = create_input_df(
        spark, "product_catalogue", [{"category_id": 2, "category_code": "d.d"}]
    )
    filled_from_dimension_df = cleansing.backfill_codes(events_df, dimension_df).filter(
        "origin = 'backfilled'"
    )
    assert column(filled_from_dimension_df, "category_code") == ["d.d"]


@pytest.fixture
def untidy_shop(make_shop):
    events = [
        make_event(),
        make_event(),
        make_event(),
        make_event(event_time=timestamp_at(0.5)),
        make_event(event_time=timestamp_at(days=1)),
        make_event(price=0),
    ]
    product = {
        "product_id": 1,
        "category_code": "a.b",
        "brand": "old",
        "brand_override": "new",
    }
    return make_shop(ecommerce_events=events, product_catalogue=[product])


def test_history_backfill_reports_stage_counts_and_is_idempotent(
    spark, untidy_shop, out
):
    for _ in range(2):
        jobs.cleansed_history_backfill(spark, untidy_shop, out)
    store = Store(spark, out)
    history = collect_sorted_tuples(
        store.read(jobs.HISTORY_TABLE), "event_time", "brand", "category_code"
    )
    assert history == [
        (timestamp_at(), "new", "a.b"),
        (timestamp_at(days=1), "new", "a.b"),
    ]
    assert collect_sorted_tuples(store.read("stages")) == [
        ("debouncing", 1, 2),
        ("deduplication", 2, 3),
        ("quarantine", 1, 5),
    ]
    assert column(store.read(cleansing.REJECTED), "reasons") == ["zero_price"]
