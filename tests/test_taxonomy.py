"""Category path suggestions and re-tag histories match brute-force reference implementations."""

from collections import defaultdict
from itertools import groupby, pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfunnel.jobs import cleansing
from fairfunnel.operators.taxonomy import TAGS, build_retag_history
from fairfunnel.plans.edit_distance import (
    find_candidate_pairs,
    find_pairs_within_distance,
)
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.segmentation import Step, solve_slice
from tests.tables import (
    timestamp_at,
    make_event,
    create_input_df,
    read_table,
    collect_sorted_tuples,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def create_string_df(spark, column_name, values):
    return literal_frame(spark, ([value] for value in values), f"{column_name} string")


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = Random(limit)
    known = {"".join(rng.choices("abc.é", k=rng.randrange(22))) for _ in range(120)}
    queries = {"", "x" * 5_000}
    for text in sorted(known) * 2:
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "B", " ", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        queries.add(text)
    candidates = [
        (q, k, edit_distance(q, k))
        for q in queries
        for k in known
        if abs(len(q) - len(k)) <= limit
    ]
    matches_df = find_pairs_within_distance(
        create_string_df(spark, "query", queries),
        create_string_df(spark, "known", known),
        limit,
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        pair for pair in candidates if pair[2] <= limit
    )


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = Random(0)
    paths = [
        "electronics." + "".join(rng.choices("abcdefghijklmnop", k=20))
        for _ in range(1_000)
    ]
    pairs = find_candidate_pairs(
        create_string_df(spark, "code", [f"{path}x" for path in paths]),
        create_string_df(spark, "path", paths),
        3,
    )
    assert 1_000 <= pairs.count() < 1_200


def test_path_suggestion_ties_are_broken_lexicographically_and_flagged_ambiguous(
    spark, make_shop
):
    shop = make_shop(
        product_catalogue=[
            {"product_id": n, "category_code": code}
            for n, code in enumerate(["toys.car", "toys.cat"])
        ],
        ecommerce_events=[
            make_event(category_code=code)
            for code in ("toys.ca", "toys.ca", "Toys", "garden", "toys", None)
        ],
    )
    assert collect_sorted_tuples(cleansing.suggest_canonical_paths(spark, shop)) == [
        ("Toys", 1, 1, "toys", 1, False),
        ("garden", 1, 0, None, None, False),
        ("toys.ca", 2, 3, "toys.car", 1, True),
    ]


def find_best_labels_brute_force(observations):
    def compute_sort_key(labels):
        n_changes = sum(a != b for a, b in pairwise(labels))
        n_mismatches = sum(
            len(set(observed) - {label})
            for observed, label in zip(observations, labels, strict=True)
        )
        return n_mismatches + 2 * n_changes, n_changes, labels

    return min(
        product(sorted(set().union(*observations)), repeat=len(observations)),
        key=compute_sort_key,
    )


@settings(deadline=None, max_examples=250)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "ab", "bc"]), st.integers(1, 4)),
        min_size=1,
    )
)
def test_segmentation_matches_brute_force_on_short_series(encoded_runs):
    observations = [observed for observed, n in encoded_runs for _ in range(n)][:8]
    runs = [
        list(run)
        for _, run in groupby(enumerate(observations), key=lambda pair: pair[1])
    ]
    actual_runs = solve_slice(
        [Step(run[0][0], list(run[0][1]), len(run)) for run in runs], None, None, 2
    )["runs"]
    expected_runs = groupby(
        enumerate(find_best_labels_brute_force(observations)), key=lambda pair: pair[1]
    )
    assert [(run["since"], run["value"]) for run in actual_runs] == [
        next(run) for _, run in expected_runs
    ]


def find_best_labels_by_forward_search(observations):
    """Find the optimal labels by Viterbi search. Each state is (cost, change count, path with one character per label)."""
    candidates = sorted(set().union(*observations))
    states = dict.fromkeys(candidates, (0, 0, ""))
    for observed in observations:
        cost, n_changes, best_path = min(states.values())
        predecessors = {
            label: min(state, (cost + 2, n_changes + 1, best_path))
            for label, state in states.items()
        }
        states = {
            label: (c + len(observed - {label}), k, path + chr(candidates.index(label)))
            for label, (c, k, path) in predecessors.items()
        }
    return [candidates[ord(char)] for char in min(states.values())[2]]


def test_retag_history_matches_forward_search_on_sample_data(spark, shop):
    series = defaultdict(lambda: defaultdict(set))
    expected = []
    for row, tag in product(read_table(shop, "ecommerce_events"), TAGS):
        if None not in (row["product_id"], row["event_time"], row[tag]):
            series[row["product_id"], tag][row["event_time"]].add(row[tag])
    for key, values_by_time in series.items():
        assignments = zip(
            sorted(values_by_time),
            find_best_labels_by_forward_search(
                [*map(values_by_time.get, sorted(values_by_time))]
            ),
            strict=True,
        )
        for label, run in groupby(assignments, key=lambda pair: pair[1]):
            timestamps = [ts for ts, _ in run]
            expected.append(
                (
                    *key,
                    timestamps[0],
                    label,
                    sum(len(values_by_time[ts] - {label}) for ts in timestamps),
                )
            )
    history = cleansing.product_retag_history(spark, shop)
    assert collect_sorted_tuples(
        history, "product_id", "attribute", "valid_from", "value", "n_noise"
    ) == sorted(expected)
    assert len(expected) > len(series)


def test_retag_history_detects_change_point_and_counts_outliers_as_noise(
    spark, make_shop
):
    brands = (
        ["acme"] * 4
        + ["Acme"] * 2
        + ["acme"] * 3
        + ["bolt"] * 3
        + ["", "bolt", None, "acme"]
    )
    events = [
        make_event(event_time=timestamp_at(second), brand=brand)
        for second, brand in enumerate(brands)
    ]
    edge_cases = [
        make_event(event_time=timestamp_at(9), brand="cog"),
        make_event(product_id=None),
        make_event(event_time=None),
    ]
    assert collect_sorted_tuples(
        cleansing.product_retag_history(
            spark, make_shop(ecommerce_events=events * 2 + edge_cases)
        )
    ) == [
        (1, "brand", timestamp_at(0), timestamp_at(9), "acme", None, 9, 2),
        (1, "brand", timestamp_at(9), None, "bolt", "acme", 7, 3),
        (1, "category_code", timestamp_at(0), None, "home.audio", None, 16, 0),
    ]


def test_sliced_and_unsliced_retag_histories_match_for_hot_keys(spark):
    rng, events = Random(7), []
    for product_id, (n_brands, noise_rate) in enumerate(
        [(2, 0.0), (3, 0.2), (2, 0.9), (4, 0.5)]
    ):
        true_brand = "a"
        for second in range(400):
            true_brand = (
                rng.choice("abcd"[:n_brands]) if rng.random() < 0.06 else true_brand
            )
            for _ in range(rng.choice([1, 1, 2])):
                brand = (
                    rng.choice("abcd"[:n_brands])
                    if rng.random() < noise_rate
                    else true_brand
                )
                events.append(
                    make_event(
                        product_id=product_id,
                        event_time=timestamp_at(second),
                        brand=brand,
                    )
                )
    events_df = create_input_df(spark, "ecommerce_events", events)
    unsliced_history = collect_sorted_tuples(build_retag_history(events_df))
    assert (
        collect_sorted_tuples(build_retag_history(events_df, slice_instants=13))
        == unsliced_history
        and len(unsliced_history) > 30
    )
