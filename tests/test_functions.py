"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from fairfunnel.functions import clock, cohorts, formats
from fairfunnel.functions.arithmetic import rounded_ratio
from fairfunnel.functions.conversion import COHORT_COUNT_COLUMNS, impact_ratio
from fairfunnel.functions.hashing import event_hash, fingerprint
from fairfunnel.functions.validation import rejection_reasons
from fairfunnel.plans.frames import literal_frame
from tests.tables import timestamp_at, session


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in literal_frame(spark, rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, data_type, cases):
    """Assert that ``expression`` maps each key of ``cases``, supplied as column ``x``, to its value."""
    results = evaluate(
        spark, expression, f"x {data_type}", [(input_value,) for input_value in cases]
    )
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.mark.parametrize("places", [0, 2, 3, 4])
def test_rounded_ratio_rounds_exact_value_half_to_even(spark, places):
    numerators = [
        0,
        1,
        -1,
        3,
        5,
        -5,
        25,
        201,
        2675,
        1005,
        -2675,
        10**12 + 5,
        123_456_789_012_345,
    ]
    pairs = list(
        product(numerators, [1, 2, 3, 7, 8, 16, 200, 1000, 20_000, 10**13 + 1])
    )
    expected = [float(round(Fraction(*pair), places)) for pair in pairs]
    assert (
        evaluate(spark, rounded_ratio("a", "b", places), "a bigint, b bigint", pairs)
        == expected
    )


def test_rounded_ratio_is_null_for_zero_divisor_or_null_input(spark):
    pairs = [(1, 0), (0, 0), (None, 1), (1, None)]
    assert (
        evaluate(spark, rounded_ratio("a", "b", 2), "a bigint, b bigint", pairs)
        == [None] * 4
    )


def test_impact_ratio_is_exact_at_threshold_and_null_for_zero_divisor(spark):
    counts = [
        (300, 51, 700, 140),
        (10, 0, 10, 1),
        (0, 1, 10, 1),
        (10, 1, 0, 1),
        (10, 1, 10, 0),
    ]
    schema = ", ".join(f"{name} bigint" for name in COHORT_COUNT_COLUMNS)
    assert evaluate(spark, impact_ratio(), schema, counts) == [
        0.85,
        0.0,
        None,
        None,
        None,
    ]


def test_cohort_groupings_differ_at_boundary_values(spark):
    low = cohorts.LOW_TIER
    mid = cohorts.MID_TIER
    high = cohorts.HIGH_TIER
    cases = {
        Decimal("-0.010"): (None, 0, False),
        Decimal("0.000"): (low, 0, False),
        Decimal("0.300"): (low, 1, False),
        Decimal("0.500"): (mid, 1, False),
        Decimal("0.600"): (mid, 2, True),
        Decimal("1.010"): (high, 2, True),
        Decimal("1.011"): (None, 2, True),
        None: (None, None, False),
    }
    groupings = struct(
        cohorts.minority_tier("x"), cohorts.tier_index("x"), cohorts.in_high_cohort("x")
    )
    assert_maps(spark, groupings, "decimal(4,3)", cases)


def test_normalize_zip5_pads_leading_zeros_and_rejects_malformed_codes(spark):
    valid = {"501": "00501", " 1234 ": "01234", "90210-0001": "90210"}
    invalid = dict.fromkeys([None, "", "12", "123456", "90210-1", "90210\n", "١٢٣٤٥"])
    assert_maps(spark, formats.normalize_zip5("x"), "string", valid | invalid)


def test_uuid_validation_requires_full_match(spark):
    uuid = session(1)
    cases = {
        uuid: True,
        uuid.upper(): True,
        f"{uuid}\n": False,
        f" {uuid}": False,
        uuid.replace("4", "４"): False,
    }
    assert_maps(spark, formats.matches_fully("x", formats.UUID), "string", cases)


def test_category_expands_to_ancestor_paths_or_unmapped(spark):
    cases = {"a.b.a": ["a", "a.b", "a.b.a"]} | dict.fromkeys(
        [None, "a", "A.b", "a.b.c.d.e.f"], ["unmapped"]
    )
    assert_maps(
        spark,
        formats.category_ancestor_paths(formats.category_or_unmapped("x")),
        "string",
        cases,
    )


def test_null_category_has_null_ancestor_paths_with_ansi_disabled(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    assert_maps(
        non_ansi_spark, formats.category_ancestor_paths("x"), "string", {None: None}
    )


def test_geographic_feature_check_is_case_insensitive_and_ignores_incidental_substrings(
    spark,
):
    cases = {
        "city": True,
        "City": True,
        "ZIP_prefix": True,
        "latency_ms": False,
        " city": False,
        "gzip": False,
    }
    assert_maps(spark, formats.is_geographic_feature("x"), "string", cases)


def test_parse_json_requires_single_complete_value(spark):
    cases = {' {"a": 1} ': 1} | dict.fromkeys(
        [None, "", '{"a": 1', '{"a": 1} x', "{'a': 1}", '{"a": 1}{"a": 2}']
    )
    cases |= dict.fromkeys(
        ['{"a": 1},"x":1', '{"a": 1},"x"]', '{"a": 1},"reached_end":true}']
    )
    assert_maps(spark, formats.parse_json("x", "struct<a: int>")["a"], "string", cases)


def test_day_and_week_boundaries_use_utc(either_session):
    cases = {
        timestamp_at(): (date(2024, 12, 2), date(2024, 12, 2)),
        timestamp_at(-0.000001): (date(2024, 12, 1), date(2024, 11, 25)),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    }
    assert_maps(
        either_session,
        struct(clock.utc_day("x"), clock.week_start("x")),
        "timestamp",
        cases,
    )


@pytest.mark.parametrize(
    "hashed", [lambda: event_hash("t", "s", "p", "k"), lambda: fingerprint("tspk")]
)
def test_distinct_keys_have_no_hash_collisions(spark, hashed):
    strings = [None, "", "~", "|", "1", "1|1", "0:", "a"]
    keys = list(
        product(
            [None, timestamp_at(), timestamp_at(0.000001)], strings, [None, 1], strings
        )
    )
    assert len(
        set(
            evaluate(spark, hashed(), "t timestamp, s string, p bigint, k string", keys)
        )
    ) == len(keys)


def test_rejection_reasons_are_sorted_and_null_checks_count_as_failures(spark):
    reasons = rejection_reasons({"small": col("x") > 5, "odd": col("x") % 2 == 0})
    assert_maps(
        spark,
        reasons,
        "int",
        {6: "", 7: "odd", 2: "small", 1: "odd,small", None: "odd,small"},
    )
