"""The nightly audit needs only the warehouse and writes one metrics table, its alerts and an audit log of decisions."""

import json

from fairfunnel.cli import GATE_FAILED_EXIT_CODE, main
from fairfunnel.jobs import fairness, maintenance
from fairfunnel.operators.assessment import DISPARATE_IMPACT, METRIC_TYPES
from fairfunnel.sources.store import Outputs
from tests.tables import (
    timestamp_at,
    count_row_values,
    make_account_change,
    column,
    collect_dicts,
    make_event,
    model,
    recommendation,
    session,
    collect_sorted_tuples,
)

HIGH, LOW = "00001", "00002"
CENSUS = [
    [
        "NAME",
        "B01003_001E",
        "B19013_001E",
        "B02001_002E",
        "B02001_003E",
        "B03003_003E",
        "zip code tabulation area",
    ],
    ["High", "100", "1", "20", "50", "30", HIGH],
    ["Low", "100", "1", "50", "25", "25", LOW],
]
# (user, ZIP code, model, purchases), with four views each. User 5 would bring model 2 to parity but is erased.
VISITS = [
    (1, HIGH, 1, 2),
    (2, LOW, 1, 2),
    (3, HIGH, 2, 1),
    (4, LOW, 2, 2),
    (5, HIGH, 2, 4),
    (6, None, 2, 0),
]


def test_audit_writes_metrics_and_logs_decisions_once_per_night(
    spark, make_shop, out, tmp_path
):
    shop = make_shop(
        ecommerce_events=[
            make_event(
                user_id=user_id,
                user_session=session(user_id),
                event_time=timestamp_at(1 + i),
                event_type=event_type,
            )
            for user_id, _, _, n_purchases in VISITS
            for i, event_type in enumerate(["view"] * 4 + ["purchase"] * n_purchases)
        ],
        recommendation_log=[
            recommendation(
                user_id,
                user_id=user_id,
                session_uuid=session(user_id),
                model_version_id=version,
            )
            for user_id, _, version, _ in VISITS
        ],
        account_changes=[
            *(
                make_account_change(user_id, user_id, timestamp_at(), zip=zip_code)
                for user_id, zip_code, _, _ in VISITS
            ),
            make_account_change(9, 5, timestamp_at(), change_type="erase_request"),
        ],
        zip_reference=[
            {"zip": row[-1], "city": "Exampleton", "state_code": "ZZ"}
            for row in CENSUS[1:]
        ],
        api_responses=[
            {
                "response_id": 1,
                "feed": "census",
                "data_year": 2024,
                "fetched_at": timestamp_at(),
                "http_status": 200,
            }
            | {"body": json.dumps(CENSUS)}
        ],
        product_catalogue=[{"product_id": 1}],
        model_versions=[
            model(version, retired_at=timestamp_at(days=7)) for version in (1, 2, 3)
        ],
    )
    weekly_metrics = fairness.warehouse_nightly_audit(spark, shop, out)
    assert collect_sorted_tuples(
        weekly_metrics, "model_version_id", "n_views", "views_high", "di_ratio"
    ) == [(1, 8, 4, 1), (2, 12, 4, 0.5)]

    command = [
        "warehouse_nightly_audit",
        "--data",
        str(tmp_path / "no inputs"),
        "--out",
        out,
        "--as-of",
    ]
    assert main([*command, "2025-01-13"], spark) == GATE_FAILED_EXIT_CODE
    outputs = Outputs(spark, out)
    assert count_row_values(outputs.read("fairness_metric"), "metric_type") == {
        (metric_type,): 2 for metric_type in METRIC_TYPES
    }
    assert collect_sorted_tuples(
        outputs.read("fairness_metric_alerts"), "model_version_id", "metric_type"
    ) == [(2, DISPARATE_IMPACT)]
    entries = {
        (row["action"], row["object_id"]): json.loads(row["payload"])
        for row in collect_dicts(outputs.read("audit_log"))
    }
    assert entries["APPROVE_MODEL", "1"]["causes"] == []
    assert ("JOIN_DEMOGRAPHIC", "fairness_metric-2025-01-13") in entries
    assert [
        cause["metric_value"] for cause in entries["BLOCK_MODEL", "2"]["causes"]
    ] == [0.5]
    assert [
        cause["metric_value"] for cause in entries["BLOCK_MODEL", "3"]["causes"]
    ] == [None] * 4

    assert main([*command, "2025-01-14", "--model", "1"], spark) == 0
    assert Outputs(spark, out).read("fairness_metric").count() == 16
    assert all(column(maintenance.warehouse_integrity(spark, out), "passed"))
