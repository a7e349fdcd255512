"""Tests for CLI result publishing and the exit codes used to gate releases."""

import pytest

from fairfunnel.cli import GATE_FAILED_EXIT_CODE, JOBS, main
from fairfunnel.sources.store import Store
from tests.tables import (
    timestamp_at,
    make_event,
    model,
    recommendation,
    make_feature_snapshots,
)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)


def test_missing_input_is_reported_as_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["daily_volume", "--data", str(tmp_path)], spark)
    assert "has neither ecommerce_events.parquet" in capsys.readouterr().err


def test_result_is_published_under_job_name(spark, make_shop, out):
    shop = make_shop(ecommerce_events=[make_event()] * 5)
    assert (
        main(
            [
                "sample_events",
                "--data",
                shop,
                "--out",
                out,
                "--size",
                "3",
                "--seed",
                "1",
            ],
            spark,
        )
        == 0
    )
    assert Store(spark, out).read("sample_events").count() == 3


@pytest.mark.parametrize(
    ("threshold", "status"),
    [("50", 0), ("49.9", GATE_FAILED_EXIT_CODE), ("", GATE_FAILED_EXIT_CODE)],
)
def test_rule_gate_exits_nonzero_when_csv_rule_fails(
    spark, make_shop, tmp_path, threshold, status
):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(
        f'name,dimension,severity,sql_test,threshold\ndear,Validity,Low,"price IN (8, 9)",{threshold}\n'
    )
    shop = make_shop(ecommerce_events=[make_event(price=1), make_event(price=9)])
    assert (
        main(["rule_catalogue_gate", "--data", shop, "--rules", str(rules_path)], spark)
        == status
    )


@pytest.mark.parametrize(
    ("as_of", "status"),
    [("2024-12-08T23:59", 0), ("2024-12-09", GATE_FAILED_EXIT_CODE)],
)
def test_deployment_gate_fails_when_completed_week_has_no_metric(
    spark, make_shop, out, as_of, status
):
    shop = make_shop(model_versions=[model(1, timestamp_at())])
    assert (
        main(
            ["model_deployment_gate", "--data", shop, "--out", out, "--as-of", as_of],
            spark,
        )
        == status
    )


@pytest.mark.parametrize(
    ("version", "status"),
    [("1", 0), ("2", GATE_FAILED_EXIT_CODE), ("3", GATE_FAILED_EXIT_CODE)],
)
def test_geo_screening_passes_only_screened_models_without_geo_features(
    spark, make_shop, out, version, status
):
    recommendations = [
        recommendation(model_id, model_version_id=model_id) for model_id in (1, 2)
    ]
    shop = make_shop(
        recommendation_log=recommendations,
        feature_log=make_feature_snapshots([(1, "affinity", "1"), (2, "city", "x")]),
    )
    assert (
        main(
            ["screen_geo_features", "--data", shop, "--out", out, "--model", version],
            spark,
        )
        == status
    )
