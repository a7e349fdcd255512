"""Tests that consent checks are point-in-time and that data subject requests cover exactly that user's rows."""

import json
import stat
from pathlib import Path

import pytest

from fairfunnel.jobs import governance, maintenance
from fairfunnel.operators.governance import DataSubjects
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Store
from fairfunnel.warehouse.consent_table import REWRITTEN
from fairfunnel.warehouse.erasures import IncompleteErasureError
from tests.faults import crash_at_commit, simulate_new_run
from tests.tables import (
    timestamp_at,
    count_row_values,
    make_account_change,
    column,
    make_event,
    list_parquet_files,
    location,
    model,
    recommendation,
    session,
    make_feature_snapshots,
    find_tables_with_user,
    collect_sorted_tuples,
)


def make_consent_record(consent_id, user_id, granted, ts):
    record = {
        "consent_id": consent_id,
        "user_id": user_id,
        "granted": granted,
        "ts": ts,
    }
    return record | {"consent_type": "personalised_recs"}


def test_consent_does_not_apply_retroactively_to_recommendations(
    either_session, make_shop
):
    consents = [
        make_consent_record(1, 1, True, timestamp_at(10)),
        make_consent_record(3, 1, False, timestamp_at(20)),
        make_consent_record(2, 1, True, timestamp_at(20)),
    ]
    recommendations = [
        recommendation(second, rec_timestamp=timestamp_at(second))
        for second in (9, 10, 20, 30)
    ]
    shop = make_shop(
        consent_log=[*consents, make_consent_record(0, 1, True, timestamp_at(30))],
        recommendation_log=recommendations * 2,
    )
    violations_df = governance.recommendations_without_consent(either_session, shop)
    assert collect_sorted_tuples(violations_df, "rec_id", "reason", "revoked_at") == [
        (9, "no_record", None),
        (20, "revoked", timestamp_at(20)),
    ]


def test_consented_events_include_only_users_with_active_consent(spark, make_shop):
    consents = [
        make_consent_record(1, 1, True, timestamp_at()),
        make_consent_record(2, 2, True, timestamp_at()),
        make_consent_record(3, 2, False, timestamp_at(5)),
    ]
    shop = make_shop(
        consent_log=consents,
        ecommerce_events=[make_event(user_id=user) for user in (1, 1, 2, 3, None)],
    )
    assert column(governance.consented_events(spark, shop), "user_id") == [1, 1]
    assert column(
        governance.consented_events(spark, shop, as_of=timestamp_at(4)), "user_id"
    ) == [1, 1, 2]


def test_consent_log_is_append_only(spark, make_shop, out):
    initial_batch = [
        make_consent_record(1, 1, False, timestamp_at()),
        make_consent_record(2, 1, False, timestamp_at(1)),
        make_consent_record(3, 2, True, timestamp_at()),
    ]
    modified_batch = [
        initial_batch[0],
        initial_batch[1] | {"granted": True},
        make_consent_record(4, 2, False, timestamp_at(5)),
    ]
    for batch in (initial_batch, modified_batch, modified_batch):
        stored_df = governance.consent_log_load(
            spark, make_shop(consent_log=batch), out
        )
    assert collect_sorted_tuples(stored_df, "consent_id", "granted") == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
    ]
    assert collect_sorted_tuples(
        Store(spark, out).read(REWRITTEN), "consent_id", "granted"
    ) == [(2, True)]


@pytest.fixture
def shop_with_requests(make_shop):
    """Build a shop dataset in which user 1 has both an erasure request and an access request."""
    requests = [
        make_account_change(n, 1, timestamp_at(n), change_type=change_type)
        for n, change_type in enumerate(["erase_request", "access_request"])
    ]
    return make_shop(
        account_changes=[*requests, make_account_change(5, 2, timestamp_at())],
        ecommerce_events=[
            make_event(user_id=user, event_time=timestamp_at(0.000001))
            for user in (1, 1, 2, 2, None)
        ],
        user_location=[location(1, 0.5), location(None, 0.5)],
        recommendation_log=[
            recommendation(10),
            recommendation(10),
            recommendation(20, user_id=2),
        ],
        feature_log=make_feature_snapshots(
            [(10, "a", None), (20, "a", "1"), (30, "a", "1")]
        ),
        consent_log=[make_consent_record(1, 2, True, timestamp_at())],
    )


def test_erasure_cascades_to_features_and_recovers_from_crash(
    spark, shop_with_requests, out
):
    original_contents = {
        file: file.read_bytes() for file in Path(shop_with_requests).iterdir()
    }
    with crash_at_commit(0):
        governance.erase_users(spark, shop_with_requests, out)
    assert ("feature_log", 3, 1, 2) in collect_sorted_tuples(
        governance.erase_users(spark, shop_with_requests, out)
    )
    remaining = InputReader(spark, out)
    assert column(remaining.events, "user_id") == [None, 2, 2]
    assert column(remaining.locations, "user_id") == [None]
    assert (
        column(remaining.account_changes, "user_id")
        == column(remaining.recommendations, "user_id")
        == [2]
    )
    assert column(remaining.features, "rec_id") == [20, 30]
    assert {
        file: file.read_bytes() for file in Path(shop_with_requests).iterdir()
    } == original_contents


@pytest.mark.parametrize(
    "faulty", [lambda _, df: df, lambda _, df: df.limit(0)], ids=["none", "all"]
)
def test_incorrect_erasure_is_not_published(
    spark, shop_with_requests, out, monkeypatch, faulty
):
    monkeypatch.setattr(DataSubjects, "erased_from", faulty)
    with pytest.raises(RuntimeError, match="erasure from"):
        governance.erase_users(spark, shop_with_requests, out)
    assert Store(spark, out).tables() == []


def test_access_export_contains_complete_records_for_requesting_user_only(
    strained, shop_with_requests, out
):
    assert collect_sorted_tuples(
        governance.subject_access_export(strained, shop_with_requests, out)
    ) == [(1, timestamp_at(1), 2, 1, 2, 0, 2, 1)]
    exported_counts = count_row_values(
        governance.subject_records(strained, out, 1), "table_name", "record"
    )
    records = {table: json.loads(record) for table, record in exported_counts}
    assert exported_counts.total() == 8
    assert records["ecommerce_events"]["event_time"] == "2024-12-02T00:00:00.000001Z"
    assert records["feature_log"] == {
        "snapshot_id": 1,
        "rec_id": 10,
        "feature_name": "a",
        "feature_value": None,
    }
    assert governance.subject_records(strained, out, 2).isEmpty()


def test_subsequent_erasure_purges_user_from_all_files_or_raises(spark, make_shop, out):
    changes = [make_account_change(user, user, timestamp_at()) for user in (1, 2, 3)]
    for user in (0, 1):
        changes.append(
            make_account_change(
                10 + user, user, timestamp_at(), change_type="erase_request"
            )
        )
        governance.erase_users(spark, make_shop(account_changes=changes), out)
    assert (find_tables_with_user(out, 1), find_tables_with_user(out, 2)) == (
        set(),
        {"account_changes"},
    )
    assert list_parquet_files(out) == list_parquet_files(f"{out}/restricted")
    assert stat.S_IMODE(Path(out, "restricted").stat().st_mode) == 0o700

    simulate_new_run()
    shop = make_shop(
        account_changes=[
            *changes,
            make_account_change(12, 2, timestamp_at(), change_type="erase_request"),
        ]
    )
    with pytest.raises(IncompleteErasureError, match="account_changes.*_superseded"):
        governance.erase_users(spark, shop, out)
    assert column(InputReader(spark, out).account_changes, "user_id") == [3]


def test_warehouse_export_and_erasure_preserve_referential_integrity(
    spark, make_shop, out
):
    # User 1 started two sessions: user 2 has later events in the first and a recommendation in the second.
    requests = [(1, "access_request"), (1, "erase_request"), (2, "access_request")]
    shop = make_shop(
        account_changes=[
            *(
                make_account_change(n, user, timestamp_at(), change_type=change_type)
                for n, (user, change_type) in enumerate(requests)
            ),
            *(
                make_account_change(
                    10 + user,
                    user,
                    timestamp_at(),
                    zip="01234",
                    email="made.up@example.org",
                )
                for user in (1, 2)
            ),
        ],
        ecommerce_events=[
            make_event(),
            make_event(user_id=2, received_at=timestamp_at(9)),
            make_event(user_id=2, event_time=timestamp_at(days=8)),
            make_event(user_session=session(2)),
            make_event(price=-1),
        ],
        user_location=[location(1, 0.5), location(3, 0.5)],
        zip_reference=[{"zip": "01234", "city": "Exampleton", "state_code": "ZZ"}],
        recommendation_log=[
            recommendation(10),
            recommendation(11, rank=0),
            recommendation(20, user_id=2),
            recommendation(21, user_id=2, session_uuid=session(2)),
        ],
        feature_log=make_feature_snapshots(
            (rec_id, "affinity", "1") for rec_id in (10, 11, 20, 21)
        ),
        product_catalogue=[{"product_id": 1}],
        model_versions=[model(1)],
        consent_log=[make_consent_record(1, 1, True, timestamp_at())],
    )
    with crash_at_commit(3, published=True):
        governance.warehouse_privacy_requests(spark, shop, out)
    assert collect_sorted_tuples(
        governance.warehouse_privacy_requests(spark, shop, out)
    ) == [
        (1, True, True, 2, 2, 0, 0, 0),
        (2, True, False, 1, 0, 1, 1, 1),
        (3, False, False, 0, 0, 0, 0, 0),
    ]
    store = Store(spark, out)
    assert find_tables_with_user(out, 1) == {
        "consent_event",
        "served_requests",
        "erased_recommendations",
        "subject_records",
    }
    assert collect_sorted_tuples(store.read("dim_session")) == [
        (session(1), 2, timestamp_at(days=8), timestamp_at(days=8), 1, 1)
    ]
    assert (
        column(store.read("recommendation_event"), "rec_id")
        == column(store.read("ml_feature_snapshot"), "rec_id")
        == [20]
    )
    assert collect_sorted_tuples(
        store.read("quarantined_recommendation_event"), "rec_id", "reasons"
    ) == [(21, "unknown_session")]
    assert collect_sorted_tuples(
        store.read("quarantined_ml_feature_snapshot"), "rec_id", "reasons"
    ) == [(21, "no_recommendation")]
    assert (
        column(store.read("audit_log"), "action") == ["READ_PII"]
        and store.read("email_issues").isEmpty()
    )
    assert {"user_pii", "user_address", "consent_event"} < set(
        column(governance.subject_records(spark, out, 1), "table_name")
    )
    assert all(column(maintenance.warehouse_integrity(spark, out), "passed"))
