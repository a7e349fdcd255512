"""Tests that joint feature leakage is detected and that the feature ranking matches a brute-force reference."""

import re
from collections import Counter
from decimal import Decimal
from itertools import combinations
from math import log
from random import Random

import pytest

from fairfunnel.jobs import recommender
from fairfunnel.policy import is_geographic_name
from tests.tables import (
    collect_dicts,
    location,
    read_table,
    recommendation,
    make_feature_snapshots,
    collect_sorted_tuples,
)


def compute_expected_bins(values):
    numbers = {
        value: Decimal(value)
        for value in values
        if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", value or "")
    }
    sorted_numbers = sorted(numbers[value] for value in values if value in numbers)
    min_ranks = {
        number: rank for rank, number in reversed(list(enumerate(sorted_numbers)))
    }
    return [
        (
            10 * min_ranks[numbers[value]] // len(sorted_numbers)
            if value in numbers
            else value
        )
        for value in values
    ]


def compute_expected_model_report(model_id, cohorts, feature_rows):
    n = len(cohorts)
    names = sorted({name for features in feature_rows for name in features})
    bins = {
        name: compute_expected_bins([features.get(name) for features in feature_rows])
        for name in names
    }

    def get_cell_keys(subset):
        return [tuple(bins[name][i] for name in subset) for i in range(n)]

    def conditional_entropy(subset):
        cell_counts = Counter(get_cell_keys(subset))
        joint_counts = Counter(zip(get_cell_keys(subset), cohorts, strict=True))
        return (
            sum(
                count * log(cell_counts[cell] / count)
                for (cell, _), count in joint_counts.items()
            )
            / n
        )

    def sort_key(subset):
        return round(conditional_entropy(subset), 9), sorted(subset)

    ranking = sorted(
        min(combinations(names, 2), key=sort_key, default=names),
        key=lambda name: sort_key([name]),
    )
    while len(ranking) < len(names):
        ranking = min(
            ([*ranking, name] for name in names if name not in ranking), key=sort_key
        )
    for position, name in enumerate(ranking, start=1):
        residual_entropy = conditional_entropy(ranking[:position])
        n_cells = len(set(get_cell_keys(ranking[:position])))
        leaks = conditional_entropy([]) - residual_entropy - n_cells / n >= 0.1
        yield model_id, name, position, n, conditional_entropy([]), conditional_entropy(
            [name]
        ), residual_entropy, n_cells, leaks


def compute_expected_report(data_dir):
    cohorts = {}
    features_by_rec = {}
    observations_by_model = {}
    for row in read_table(data_dir, "user_location"):
        cohorts[row["user_id"]] = (
            cohorts.get(row["user_id"]) or (row["pct_minority"] or 0) > 0.5
        )
    for row in sorted(
        read_table(data_dir, "feature_log"), key=lambda row: row["snapshot_id"]
    ):
        if not is_geographic_name(row["feature_name"]):
            features_by_rec.setdefault(row["rec_id"], {})[row["feature_name"]] = row[
                "feature_value"
            ]
    for row in read_table(data_dir, "recommendation_log"):
        if row["user_id"] is not None and row["user_id"] in cohorts:
            observation = cohorts[row["user_id"]], features_by_rec.get(
                row["rec_id"], {}
            )
            observations_by_model.setdefault(row["model_version_id"], {})[
                row["rec_id"]
            ] = observation
    reports = (
        compute_expected_model_report(
            model_id, *zip(*observations.values(), strict=True)
        )
        for model_id, observations in observations_by_model.items()
    )
    return sorted(row for report in reports for row in report)


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "shop"), ("strained", "odd_shop")]
)
def test_leakage_report_matches_brute_force(request, session, data):
    data_dir = request.getfixturevalue(data)
    report = collect_sorted_tuples(
        recommender.joint_geo_leakage(request.getfixturevalue(session), data_dir)
    )
    assert report == [
        pytest.approx(row, abs=1e-12) for row in compute_expected_report(data_dir)
    ]


def test_detects_joint_leakage_from_individually_uninformative_features(
    spark, make_shop
):
    rng, features = Random(4), []
    for user in range(2_000):
        tile = rng.randrange(100)
        hint = user % 2 if rng.random() < 0.2 else rng.randrange(2)
        shade = "dark" if (tile >= 50) == user % 2 else None
        user_features = {
            "tile": str(tile),
            "shade": shade,
            "hint": f"h{hint}",
            "ZIP3": str(user % 2),
        }
        features += [(user, name, value) for name, value in user_features.items()]
    shop = make_shop(
        user_location=[location(user, user % 2) for user in range(2_000)],
        recommendation_log=[
            recommendation(user, user_id=user) for user in range(2_000)
        ],
        feature_log=make_feature_snapshots(features),
    )
    *pair, last = sorted(
        collect_dicts(recommender.joint_geo_leakage(spark, shop)),
        key=lambda row: row["position"],
    )
    assert {row["feature_name"] for row in pair} == {"tile", "shade"}
    assert [row["leaks"] for row in pair] == [False, True]
    assert all(
        row["entropy_alone"] > max(last["entropy_alone"], log(2) - 0.01) for row in pair
    )
