"""Rules learned from historical data detect mapping drift without flagging new keys or normal noise."""

from datetime import date

from pyspark.sql.functions import col, lit

from fairfunnel.operators.dependencies import (
    Dependency,
    DependencyStats,
    measure_dependencies,
)
from fairfunnel.operators.learned_rules import compute_daily_drift, learn_rules
from fairfunnel.plans.frames import literal_frame
from fairfunnel.schemas import EVENT_COLUMNS
from fairfunnel.sources.inputs import InputReader
from tests.tables import collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 1, day) for day in (6, 7, 8, 9))
METRIC_COLUMNS = (
    "day",
    "n_rows",
    "n_unsettled",
    "n_violations",
    "error_rate",
    "broken",
)


def test_learns_noisy_dependency_and_ignores_unique_column(spark):
    rows = [
        (serial, serial % 4, "stray" if serial == 0 else "ab"[serial % 2])
        for serial in range(40)
    ]
    history = literal_frame(
        spark,
        [*rows, (40, 1, None), (41, None, "a")],
        "serial int, product int, brand string",
    )
    assert learn_rules(history) == {
        Dependency(("product",), "brand"): DependencyStats(40, 4, 1)
    }


def test_detects_swapped_mapping_even_when_consistent_within_day(either_session):
    schema = "product int, brand string, arrived date"
    history_rows = [(1, "a", None), (2, "b", None)] * 20 + [
        (3, "a", None),
        (3, "b", None),
    ]
    noisy = [(1, "a", MONDAY)] * 19 + [
        (1, "A", MONDAY),
        (1, None, MONDAY),
        (None, "a", MONDAY),
    ]
    swapped = [(1, "b", TUESDAY), (2, "a", TUESDAY)] * 10 + [(4, "a", TUESDAY)]
    tied_or_new = [(3, "a", WEDNESDAY), (4, "b", WEDNESDAY)]
    single_violation = [(1, "b", THURSDAY)] + [(4, "a", THURSDAY)] * 30
    recent_rows = noisy + swapped + tied_or_new + single_violation
    history, recent = (
        literal_frame(either_session, rows, schema)
        for rows in (history_rows, recent_rows)
    )
    rules = {Dependency(("product",), "brand"): DependencyStats(42, 3, 1)}
    assert collect_sorted_tuples(
        compute_daily_drift(history, recent, col("arrived"), rules), *METRIC_COLUMNS
    ) == [
        (MONDAY, 20, 0, 1, 0.05, False),
        (TUESDAY, 21, 1, 20, 1.0, True),
        (WEDNESDAY, 2, 2, 0, None, False),
        (THURSDAY, 31, 30, 1, 1.0, False),
    ]


def test_drift_supports_mixed_determinant_sizes_and_arbitrary_column_names(spark):
    schema = "rule int, key string, value int, day int"
    history = literal_frame(
        spark, [(1, "", 10, 0), (1, "x", 20, 0), (2, "", 30, 1)], schema
    )
    recent = literal_frame(
        spark, [(1, "", 10, 1), (1, "x", 10, 1), (2, "x", 30, 1)], schema
    )
    rules = measure_dependencies(
        history, [Dependency(("key", "rule"), "value"), Dependency(("rule",), "day")]
    )
    drift = compute_daily_drift(history, recent, lit(MONDAY), rules)
    assert collect_sorted_tuples(
        drift, "determinant", "n_unsettled", "n_violations"
    ) == [("key,rule", 1, 1), ("rule", 0, 2)]
    without_rules = compute_daily_drift(history, recent, lit(MONDAY), {})
    assert without_rules.isEmpty() and without_rules.dtypes == drift.dtypes


def test_rule_learning_does_not_shuffle_events_per_column_pair(spark, shop):
    history = InputReader(spark, shop).events.select(*EVENT_COLUMNS)
    assert (
        measure_shuffle_bytes(spark, lambda: learn_rules(history))
        < 150 * history.count()
    )
