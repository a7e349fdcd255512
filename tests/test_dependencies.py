"""Tests that the lattice search for functional dependencies matches a brute-force search."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from fairfunnel.jobs import quality
from fairfunnel.operators import dependencies
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.skew import HOT_KEY_ROWS
from fairfunnel.schemas import EVENT_COLUMNS
from tests.tables import read_table, collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes


def compute_dependency_counts(rows, lhs, rhs):
    groups = defaultdict(Counter)
    for row in rows:
        if all(row[name] is not None for name in (*lhs, rhs)):
            groups[tuple(row[name] for name in lhs)][row[rhs]] += 1
    n_rows = sum(group.total() for group in groups.values())
    return (
        n_rows,
        len(groups),
        n_rows - sum(max(group.values()) for group in groups.values()),
    )


def find_dependencies_brute_force(rows, columns):
    determinants = [
        lhs for size in (1, 2, 3) for lhs in combinations(sorted(columns), size)
    ]
    candidates = {
        (lhs, rhs): compute_dependency_counts(rows, lhs, rhs)
        for lhs in determinants
        for rhs in columns
        if rhs not in lhs
    }
    valid_dependencies = {
        candidate: counts
        for candidate, counts in candidates.items()
        if counts[0] and 20 * counts[2] <= counts[0]
    }
    return sorted(
        (",".join(lhs), rhs, *counts, counts[2] / counts[0])
        for (lhs, rhs), counts in valid_dependencies.items()
        if not any(
            other_rhs == rhs and set(other_lhs) < set(lhs)
            for other_lhs, other_rhs in valid_dependencies
        )
    )


def test_finds_only_expected_dependencies_for_each_determinant_size(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "_SETS_PER_SCAN", 20)
    rng, rows = Random(8), []
    for i in range(400):
        a = rng.randrange(3)
        b = rng.choice(["", " ", "x", "X"])
        c = rng.choice([0, 1, None])
        noisy_a = a + (i % 20 == 0)
        derived_ab = (a + len(b)) % 2
        derived_abc = (a + len(b) + (c or 0)) % 3
        rows.append(
            {
                "a": a,
                "n": b,
                "c": c,
                "near": noisy_a,
                "two": derived_ab,
                "three": derived_abc,
            }
        )
    df = literal_frame(
        spark,
        (row.values() for row in rows),
        "a int, n string, c int, near int, two int, three int",
    )
    actual = collect_sorted_tuples(dependencies.discover_minimal_dependencies(df))
    assert actual == find_dependencies_brute_force(rows, df.columns)
    assert {("a", "near", 0.05), ("a,n", "two", 0), ("a,c,n", "three", 0)} <= {
        (*row[:2], row[-1]) for row in actual
    }


def test_matches_brute_force_on_edge_case_events(spark, odd_shop):
    expected = find_dependencies_brute_force(
        read_table(odd_shop, "ecommerce_events"), EVENT_COLUMNS
    )
    assert (
        collect_sorted_tuples(quality.discover_dependencies(spark, odd_shop))
        == expected
    )


def test_finds_approximate_product_to_brand_dependency_in_sample_data(spark, shop):
    dependency_df = quality.discover_dependencies(spark, shop).filter(
        "determinant = 'product_id' AND dependent = 'brand'"
    )
    n_rows, n_groups, n_violations = compute_dependency_counts(
        read_table(shop, "ecommerce_events"), ["product_id"], "brand"
    )
    assert collect_sorted_tuples(dependency_df, "n_rows", "n_groups", "error_rate") == [
        (n_rows, n_groups, n_violations / n_rows)
    ]


def test_search_does_not_shuffle_events_per_candidate(spark, shop):
    n_events = len(read_table(shop, "ecommerce_events"))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: quality.discover_dependencies(spark, shop)
        )
        < 400 * n_events
    )


def test_matches_brute_force_with_small_blocks_hot_keys_and_floats(spark, monkeypatch):
    session = spark.newSession()
    rng = Random(2)
    rows = []
    session.conf.set(HOT_KEY_ROWS, "20")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(dependencies, "_BLOCK_BYTES", 1)
    monkeypatch.setattr(dependencies, "_ROWS_PER_TASK", 100)
    for i in range(600):
        key = rng.choice([0, rng.randrange(60), None])
        label = None if i % 7 == 0 else str((key or 0) % 5 + (i % 40 == 0))
        rows.append(
            {
                "key": key,
                "label": label,
                "noise": rng.randrange(3),
                "zero": rng.choice([0.0, -0.0]),
            }
        )
    df = literal_frame(
        session,
        (row.values() for row in rows),
        "key int, label string, noise int, zero double",
    )
    assert collect_sorted_tuples(
        dependencies.discover_minimal_dependencies(df)
    ) == find_dependencies_brute_force(rows, df.columns)
