"""Re-ranking satisfies the price exposure limit with near-optimal utility loss."""

from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from fairfunnel.jobs import recommender
from fairfunnel.sources.store import Store
from tests.tables import (
    count_row_values,
    column,
    collect_dicts,
    location,
    recommendation,
    session,
)

HIGH, LOW = 1, 2


def make_shop_with_models(make_shop, models):
    """Build a shop from each model's high-cohort lists of (score, price) and its single low-cohort price."""
    recs, prices = [], []
    for version, (rec_lists, low_price) in enumerate(models):
        for list_index, items in enumerate([[(0.5, low_price)], *rec_lists]):
            for score, price in items:
                list_key = {
                    "model_version_id": version,
                    "session_uuid": session(list_index) if list_index > 1 else None,
                }
                user = HIGH if list_index else LOW
                recs.append(
                    recommendation(
                        len(recs),
                        user_id=user,
                        product_id=len(recs),
                        score=score,
                        **list_key,
                    )
                )
                prices.append({"product_id": len(prices), "base_price": price})
    locations = [location(HIGH, 0.1), location(HIGH, 0.9), location(LOW, 0.5)]
    return (
        make_shop(
            recommendation_log=recs * 2,
            product_catalogue=prices,
            user_location=locations,
        ),
        recs,
        prices,
    )


def compute_attention_weighted_sums(rec_lists):
    """Return the weighted score sum, weighted price sum and total weight, using 1 / rank as the attention weight."""
    return sum(
        np.array([*item, 1]) / rank
        for items in rec_lists
        for rank, item in enumerate(items, start=1)
    )


def test_reranking_short_lists_is_close_to_brute_force_optimum(spark, make_shop):
    rng, models = Random(5), []
    for _ in range(25):
        rec_lists = [
            [(rng.randrange(17) / 16, rng.randint(1, 9) * 10) for _ in range(3)]
            for _ in range(4)
        ]
        _, exposure, attention = compute_attention_weighted_sums(
            sorted(items, key=lambda item: -item[0]) for items in rec_lists
        )
        models.append(
            (rec_lists, round(exposure / attention / rng.uniform(1.05, 1.5), 2))
        )
    shop, recs, prices = make_shop_with_models(make_shop, models)
    result = collect_dicts(recommender.fair_rerank(spark, shop))
    assert {row["status"] for row in result} == {
        "unchanged",
        "repaired",
        "unreachable",
    } and len(result) == len(recs)
    for version, (rec_lists, low_price) in enumerate(models):
        rows = [
            row
            for row in result
            if row["model_version_id"] == version and row["cohort"] == "high"
        ]
        reranked = {}
        for row in sorted(rows, key=lambda row: row["new_rank"]):
            session_items = reranked.setdefault(recs[row["rec_id"]]["session_uuid"], [])
            session_items.append(
                (recs[row["rec_id"]]["score"], prices[row["rec_id"]]["base_price"])
            )
            assert row["new_rank"] == len(session_items)
        utility, exposure, attention = compute_attention_weighted_sums(
            reranked.values()
        )
        ranking_sums = [
            compute_attention_weighted_sums(ranking)
            for ranking in product(*map(permutations, rec_lists))
        ]
        feasible_utilities = [
            score_sum
            for score_sum, price_sum, _ in ranking_sums
            if price_sum / attention / low_price <= 1.15
        ]
        assert rows[0]["ratio_after"] == pytest.approx(exposure / attention / low_price)
        assert rows[0]["utility_lost"] == pytest.approx(
            max(sums[0] for sums in ranking_sums) - utility, abs=1e-8
        )
        assert (rows[0]["status"] == "unreachable") == (not feasible_utilities)
        if feasible_utilities:
            assert (
                rows[0]["ratio_after"] <= 1.15
                and utility >= max(feasible_utilities) - 0.5
            )
            assert utility == pytest.approx(
                max(
                    score_sum
                    for score_sum, price_sum, _ in ranking_sums
                    if price_sum <= exposure + 1e-9
                )
            )
        else:
            assert exposure == pytest.approx(min(sums[1] for sums in ranking_sums))


def test_reranks_only_as_many_identical_lists_as_needed(either_session, make_shop, out):
    # The weighted price sum is 60,000 against a limit of 51,750. Each swap reduces it by 15 and costs 0.25 utility.
    shop, _, _ = make_shop_with_models(
        make_shop, [([[(1.0, 50), (0.5, 20)]] * 1_000, 30)]
    )
    result = recommender.fair_rerank(either_session, shop, out)
    assert 550 <= count_row_values(result, "base_rank", "new_rank")[1, 2] <= 553
    ((ratio, utility_lost),) = count_row_values(result, "ratio_after", "utility_lost")
    assert ratio <= 1.15 and 137.5 <= utility_lost <= 138.25
    assert column(Store(either_session, out).read("audit_log"), "action") == [
        "JOIN_DEMOGRAPHIC"
    ]


def test_reranking_does_not_overcorrect_sample_data(spark, shop):
    result = recommender.fair_rerank(spark, shop)
    repaired_ratios = column(
        result.filter("status = 'repaired'").select("ratio_after").distinct(),
        "ratio_after",
    )
    assert repaired_ratios and all(1.13 < ratio <= 1.15 for ratio in repaired_ratios)
    assert result.filter(
        "base_rank != new_rank AND (cohort = 'low' OR status = 'unchanged')"
    ).isEmpty()


def test_ranks_are_unchanged_when_ratio_is_at_limit_or_null(spark, make_shop):
    invalid_items = [(None, 1), (1.5, 1), (float("nan"), 1), (0.5, None), (0.5, -1)]
    shop, _, _ = make_shop_with_models(
        make_shop,
        [([[(0.9, 130), (0.1, 85), *invalid_items]], 100), ([[(0.9, 9), (0.1, 1)]], 0)],
    )
    result = recommender.fair_rerank(spark, shop).filter("base_rank = new_rank")
    assert count_row_values(result, "ratio_after", "utility_lost") == {
        (None, 0): 3,
        (1.15, 0): 3,
    }
    assert set(column(result, "status")) == {"unchanged"}
