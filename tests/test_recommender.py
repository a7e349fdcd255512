"""Tests for loading and replaying recommendation logs and retraining without geographic features."""

import math
from random import Random

import numpy as np
import pytest

from fairfunnel.cli import main
from fairfunnel.jobs import recommender
from fairfunnel.operators import geography, scoring
from fairfunnel.operators.lasso import LassoProblem
from fairfunnel.plans.frames import literal_frame
from fairfunnel.schemas import TABLES
from fairfunnel.sources.store import Store
from fairfunnel.warehouse.provenance_tables import BLOCKERS, RECOMMENDATIONS, SNAPSHOTS
from tests.tables import (
    timestamp_at,
    count_row_values,
    column,
    collect_dicts,
    make_event,
    create_input_df,
    model,
    read_table,
    recommendation,
    session,
    make_feature_snapshots,
    collect_sorted_tuples,
    write_table,
)


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_event_is_attributed_to_latest_preceding_recommendation(
    either_session, make_shop
):
    recommendations = [
        *map(recommendation, [1, 2]),
        recommendation(3, rec_timestamp=timestamp_at(9)),
        recommendation(4, user_id=2),
    ]
    events = [
        make_event(event_time=timestamp_at(second), user_session=session(1).upper())
        for second in (-1, 0.5, 9)
    ]
    shop = make_shop(ecommerce_events=events, recommendation_log=recommendations * 2)
    attributed = recommender.attribute_events_to_models(either_session, shop)
    assert collect_sorted_tuples(attributed, "rec_id", "lag_seconds") == [
        (None, None),
        (2, 0.5),
        (3, 0.0),
    ]


def test_lists_products_ranked_above_viewed_product(spark, make_shop):
    recommendations = [
        recommendation(n, product_id=10 * n, rank=rank)
        for n, rank in [(1, 2), (2, 1), (3, 2), (4, 3), (5, 4)]
    ]
    shop = make_shop(
        recommendation_log=recommendations,
        ecommerce_events=[make_event(product_id=20), make_event(product_id=40)],
    )
    assert collect_sorted_tuples(recommender.ranked_above_viewed(spark, shop)) == [
        (2, 20, 1, [], 0),
        (4, 40, 3, [20, 10, 30], 2),
    ]


def test_reload_adds_only_newly_valid_rows(spark, make_shop, out):
    input_tables = {
        "recommendation_log": [
            recommendation(1),
            recommendation(2, model_version_id=2),
            recommendation(3, rank=0),
        ]
        * 2,
        "feature_log": make_feature_snapshots(
            [
                (1, "affinity", "1"),
                (1, "zip", "01234"),
                (2, "affinity", "2"),
                (9, "x", ""),
            ]
        )
        * 2,
        "product_catalogue": [{"product_id": 1}],
        "ecommerce_events": [make_event()],
    }
    initial_shop, updated_shop = (
        make_shop(**input_tables, model_versions=models)
        for models in ([model(1)], [model(1), model(2)])
    )
    expected = [
        (1, True, "", 1, 1),
        (2, False, "unknown_model", 0, 0),
        (3, False, "bad_rank", 0, 0),
    ]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                recommender.recommendation_log_load(spark, initial_shop, out)
            )
            == expected
        )
    recommender.recommendation_log_load(spark, updated_shop, out)
    store = Store(spark, out)
    assert column(store.read(RECOMMENDATIONS), "rec_id") == [1, 2]
    assert column(store.read(SNAPSHOTS), "snapshot_id") == [1, 3]
    assert collect_sorted_tuples(
        store.read(f"quarantined_{RECOMMENDATIONS}"), "rec_id", "reasons"
    ) == [(3, "bad_rank")]
    quarantined = collect_sorted_tuples(
        store.read(f"quarantined_{SNAPSHOTS}"), "snapshot_id", "reasons"
    )
    assert quarantined == [(2, "geographic"), (4, "no_recommendation")]
    assert collect_sorted_tuples(
        store.read(BLOCKERS), "model_version_id", "feature_name"
    ) == [(1, "zip")]


def test_rejects_recommendations_with_orphaned_foreign_keys(spark, make_shop):
    invalid_references = [
        {"product_id": 2},
        {"product_id": 3},
        {"session_uuid": session(2)},
        {"user_id": 9},
        {"session_uuid": "x"},
    ]
    shop = make_shop(
        recommendation_log=[
            recommendation(rec_id, **overrides)
            for rec_id, overrides in enumerate(invalid_references)
        ],
        ecommerce_events=[
            make_event(),
            make_event(product_id=3, user_session=session(2), price=-1),
        ],
        product_catalogue=[{"product_id": 1}, {"product_id": 2}],
        model_versions=[model(1)],
    )
    reasons = [
        "unknown_product",
        "unknown_product",
        "unknown_session",
        "unknown_user",
        "bad_session",
    ]
    assert collect_sorted_tuples(
        recommender.recommendation_log_load(spark, shop), "rec_id", "reasons"
    ) == list(enumerate(reasons))


def test_geographic_features_are_dropped_from_long_and_wide_tables(
    spark, make_shop, out
):
    names = ["lat", "Zip_Prefix", "latency_ms"]
    shop = make_shop(
        recommendation_log=[recommendation(1)],
        feature_log=make_feature_snapshots((1, name, "1") for name in names),
    )
    verdicts = dict(
        collect_sorted_tuples(
            recommender.screen_geo_features(spark, shop, out), "feature_name", "verdict"
        )
    )
    assert [verdicts[name] for name in names] == ["blocked", "suspect", "allowed"]
    assert column(Store(spark, out).read("feature_store"), "feature_name") == [
        "latency_ms"
    ]
    wide_df = spark.range(1).selectExpr(*(f"1 AS {name}" for name in names))
    assert geography.drop_geographic_columns(wide_df).columns == ["latency_ms"]


def test_replay_reports_missing_inputs_and_ranks_only_complete_lists(
    either_session, make_shop
):
    recommendations = [
        recommendation(1, score=1 / (1 + math.exp(-1.25)), rank=2),
        recommendation(2, score=0.9, session_uuid=session(1).upper()),
        recommendation(3, score=None, user_id=None),
        recommendation(4, user_id=None),
        recommendation(5, model_version_id=2),
        recommendation(6, model_version_id=99),
    ]
    terms = [
        (1, None, None, -1),
        (1, "affinity", None, 2),
        (1, "affinity", "1e3", 0.5),
        (99, None, None, 1),
    ]
    shop = make_shop(
        recommendation_log=recommendations * 2,
        feature_log=make_feature_snapshots(
            [(1, "affinity", "9"), (1, "affinity", "1"), (2, "affinity", "1e3")]
        ),
        exploration_log=[
            {"rec_id": rec_id, "noise": 0.25} for rec_id in (1, 1, 2, 3, 5, 6)
        ],
        model_versions=[model(1), model(2)],
        model_weights=[
            dict(zip(TABLES["model_weights"].names, (0, *term), strict=True))
            for term in terms
        ],
    )
    replayed = recommender.replay_recommendations(either_session, shop)
    assert collect_sorted_tuples(
        replayed, "rec_id", "status", "replayed_rank", "rank_faithful"
    ) == [
        (1, "faithful", 1, False),
        (2, "differs", 2, False),
        (3, "no_score", None, None),
        (4, "no_noise", None, None),
        (5, "no_model", None, None),
        (6, "no_model", None, None),
    ]


def test_saved_model_replays_long_recommendation_list(
    strained, make_shop, tmp_path, out
):
    devices = ["phone", "desk"] * 50
    recommendations = [recommendation(rec_id, rank=rec_id + 1) for rec_id in range(100)]
    shop = make_shop(
        recommendation_log=recommendations,
        feature_log=make_feature_snapshots(
            (rec_id, "device", device) for rec_id, device in enumerate(devices)
        ),
        exploration_log=[{"rec_id": rec_id, "noise": 0} for rec_id in range(100)],
        model_versions=[model(1)],
    )
    terms = [
        {"feature_value": "phone", "weight": -1},
        {"feature_value": "desk", "weight": 1},
    ]
    weights_path = tmp_path / "saved.parquet"
    write_table(
        weights_path,
        "model_weights",
        [term | {"model_version_id": 1, "feature_name": "device"} for term in terms],
    )
    assert (
        main(
            [
                "replay_recommendations",
                "--data",
                shop,
                "--out",
                out,
                "--weights",
                str(weights_path),
            ],
            strained,
        )
        == 0
    )
    replayed = Store(strained, out).read("replayed_recommendations")
    reranked_ids = [
        rec_id
        for _, rec_id in collect_sorted_tuples(replayed, "replayed_rank", "rec_id")
    ]
    assert reranked_ids == [*range(1, 100, 2), *range(0, 100, 2)]


def test_saved_weights_and_logged_noise_reproduce_served_scores(spark, shop):
    statuses = count_row_values(
        recommender.replay_recommendations(spark, shop), "status"
    )
    assert statuses["faithful",] > 9 * statuses["differs",]


def test_multi_pass_lasso_matches_joint_fit_when_terms_exceed_optimiser_capacity(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(600, 5))
    is_positive = rng.random(600) < 1 / (1 + np.exp(-features @ [2, -1.5, 1, 1, 0]))
    labels = literal_frame(
        spark, enumerate(is_positive.astype(float)), "example long, label double"
    )
    # Add a unique term per example to mimic a high-cardinality categorical feature with one value per user.
    entry_rows = [(*index, value) for index, value in np.ndenumerate(features)] + [
        (n, 5 + n, 1.0) for n in range(600)
    ]
    entries = literal_frame(spark, entry_rows, "example long, term long, amount double")
    joint_weights, multi_pass_weights = (
        dict(
            collect_sorted_tuples(
                LassoProblem(labels, entries, 605, n_slots).fit(0.03).weights
            )
        )
        for n_slots in (605, 4)
    )
    assert joint_weights.keys() == {0, 1, 2, 3} and multi_pass_weights == pytest.approx(
        joint_weights, abs=0.01
    )


def test_retraining_finds_predictive_feature_among_600_noise_features(spark, make_shop):
    rng = np.random.default_rng(0)
    values = rng.random((1_600, 601)).round(2)
    is_viewed = rng.random(1_600) < values[:, 0]
    names = ["affinity", *(f"noise_{i}" for i in range(600))]
    shop = make_shop(
        recommendation_log=[
            recommendation(
                n, product_id=n, rec_timestamp=timestamp_at(days=28 * (n >= 600))
            )
            for n in range(1_600)
        ],
        feature_log=make_feature_snapshots(
            (n, name, str(value))
            for n, row in enumerate(values)
            for name, value in zip(names, row, strict=True)
        ),
        ecommerce_events=[
            make_event(product_id=n, event_time=timestamp_at(days=30))
            for n in np.flatnonzero(is_viewed)
        ],
    )
    predictions = dict(
        collect_sorted_tuples(
            recommender.retrain_without_geo_features(spark, shop),
            "rec_id",
            "probability",
        )
    )
    baseline_auc = area_under_curve(is_viewed[600:], values[600:, 0])
    assert (
        area_under_curve(is_viewed[600:], list(predictions.values()))
        >= baseline_auc - 0.03
        > 0.75
    )


def test_retrained_model_holdout_auc_is_comparable_to_affinity_baseline(
    spark, shop, out
):
    predictions = collect_dicts(
        recommender.retrain_without_geo_features(spark, shop, out)
    )
    affinity = {}
    for row in sorted(
        read_table(shop, "feature_log"), key=lambda row: row["snapshot_id"]
    ):
        if row["feature_name"] == "affinity":
            is_numeric = (
                (row["feature_value"] or "").lstrip("-").replace(".", "", 1).isdigit()
            )
            affinity[row["rec_id"]] = float(row["feature_value"]) if is_numeric else 0
    labels = [row["viewed"] for row in predictions]
    baseline_auc = area_under_curve(
        labels, [affinity.get(row["rec_id"], 0) for row in predictions]
    )
    assert (
        area_under_curve(labels, [row["probability"] for row in predictions])
        >= baseline_auc - 0.03
        > 0.5
    )
    names = column(Store(spark, out).read(recommender.MODEL_FEATURES), "feature_name")
    assert "affinity" in names and "zip_code" not in names


def test_geographic_features_and_holdout_labels_do_not_affect_predictions(
    spark, make_shop
):
    rng = Random(2)
    recommendations = [
        recommendation(
            n, product_id=n, rec_timestamp=timestamp_at(days=28 * (n >= 200))
        )
        for n in range(260)
    ]
    affinity = [
        (n, "affinity", rng.choice([f"{rng.random():.2f}"] * 9 + ["1e400", None]))
        for n in range(250)
    ]
    viewed = {n for n, _, value in affinity[:200] if rng.random() < float(value or 0)}

    def train_and_predict(leaky_feature, holdout_views):
        views = [
            make_event(product_id=n, event_time=timestamp_at(days=30))
            for n in viewed | holdout_views
        ]
        features = make_feature_snapshots(
            affinity + [(n, leaky_feature, str(int(n in viewed))) for n in range(260)]
        )
        shop = make_shop(
            recommendation_log=recommendations,
            feature_log=features,
            ecommerce_events=views,
        )
        return dict(
            collect_sorted_tuples(
                recommender.retrain_without_geo_features(spark, shop),
                "rec_id",
                "probability",
            )
        )

    predictions = train_and_predict("lat", {201})
    assert predictions == train_and_predict("ZIP3", {*range(230, 260)})
    assert list(predictions) == [*range(200, 260)] and all(
        0 < p < 1 for p in predictions.values()
    )
    assert len(set(predictions.values())) > 20


def test_rejects_model_with_geographic_features(spark):
    with pytest.raises(ValueError, match="Zip_Prefix"):
        scoring.require_no_geographic_features(
            create_input_df(spark, "model_weights", [{"feature_name": "Zip_Prefix"}])
        )
