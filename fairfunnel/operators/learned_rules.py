"""Learn data quality rules from a table's historical functional dependencies, and validate new rows against them.

A dependency such as "the product determines the brand" can hold within every single day and still be violated over
time, as when a release permanently swaps two brands. Each rule therefore uses the historical *majority value* per key
(the value in more than half of that key's rows) as its baseline. The baseline grows with the data, so it is joined as
a DataFrame and never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
    when,
)

from fairfunnel.functions.arithmetic import total
from fairfunnel.functions.validation import all_not_null
from fairfunnel.operators.dependencies import (
    MAX_ERROR,
    Dependency,
    DependencyStats,
    find_valid_dependencies,
)
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.skew import skew_join

# A nearly unique column trivially determines every other column, so it is useless for validating new rows.
MIN_ROWS_PER_KEY = 2

# Short-lived keys, such as sessions, leave few rows to evaluate per day. A single violation must not trigger an alert.
MIN_EVALUATED_ROWS = 20

_RULES_SCHEMA = (
    "rule int, determinant string, dependent string, usual_error_rate double"
)
_DRIFT_SCHEMA = (
    "determinant string, dependent string, day date, n_rows long, n_unsettled long, n_violations long, "
    "error_rate double, usual_error_rate double, broken boolean"
)


def learn_rules(
    history: DataFrame, max_error: Fraction = MAX_ERROR
) -> dict[Dependency, DependencyStats]:
    """Return the single-column functional dependencies that hold in ``history``, excluding nearly unique keys."""
    candidates = [
        Dependency((left,), right) for left, right in permutations(history.columns, 2)
    ]
    valid = find_valid_dependencies(history, candidates, max_error)
    return {
        rule: stats
        for rule, stats in sorted(valid.items())
        if stats.n_rows >= MIN_ROWS_PER_KEY * stats.n_groups
    }


def _count_observations(
    df: DataFrame, rules: Sequence[Dependency], **group_by: Column
) -> DataFrame:
    """Count rows per ``rule``, ``key`` and ``value`` in one scan, with partial aggregation before the shuffle.

    Keys and values are structs in which other rules' columns are null, so every column keeps its own type.
    """

    def build_struct(names_by_rule: Sequence[Sequence[str]]) -> Column:
        rule_ids = {name: [] for names in names_by_rule for name in names}
        for rule_id, names in enumerate(names_by_rule):
            for name in names:
                rule_ids[name].append(rule_id)
        return struct(
            *(
                when(col("rule").isin(rule_ids[c]), col("row")[c]).alias(c)
                for c in rule_ids
            )
        )

    applicable = array(
        *(
            when(all_not_null(*sorted(rule.columns)), rule_id)
            for rule_id, rule in enumerate(rules)
        )
    )
    row_struct = struct(*sorted(set().union(*(rule.columns for rule in rules)))).alias(
        "row"
    )
    exploded = df.select(
        row_struct,
        explode(applicable).alias("rule"),
        *(group_by[c].alias(c) for c in group_by),
    )
    key = build_struct([rule.determinant for rule in rules])
    value = build_struct([[rule.dependent] for rule in rules])
    groups = exploded.filter(isnotnull("rule")).groupBy(
        "rule", key.alias("key"), value.alias("value"), *group_by
    )
    return groups.agg(count("*").alias("n"))


def _get_majority_values(history: DataFrame, rules: Sequence[Dependency]) -> DataFrame:
    by_key = _count_observations(history, rules).groupBy("rule", "key")
    modes = by_key.agg(
        max_by("value", "n").alias("settled"),
        (2 * F.max("n") > F.sum("n")).alias("has_majority"),
    )
    return modes.filter("has_majority").drop("has_majority")


def compute_daily_drift(
    history: DataFrame,
    recent: DataFrame,
    day: Column,
    rules: Mapping[Dependency, DependencyStats],
    max_error: Fraction = MAX_ERROR,
) -> DataFrame:
    """Count the ``recent`` rows that differ from their key's majority value in ``history``, per rule and ``day``.

    Rows with a null in a rule's columns are excluded from that rule, and duplicates are all counted. Rows whose key is
    new or has no majority count as ``n_unsettled``; ``error_rate`` is computed over the rest, and is null if there are
    none. A rule is ``broken`` on a day when that rate exceeds ``max_error`` over at least ``MIN_EVALUATED_ROWS`` rows.
    """
    if not rules:
        return literal_frame(recent.sparkSession, [], _DRIFT_SCHEMA)
    observed = _count_observations(recent, list(rules), day=day)
    with_baseline = skew_join(
        observed, _get_majority_values(history, list(rules)), ["rule", "key"]
    )
    counts = with_baseline.groupBy("rule", "day").agg(
        total("n").alias("n_rows"),
        total("n", isnull("settled")).alias("n_unsettled"),
        total("n", col("value") != col("settled")).alias("n_violations"),
    )
    rule_rows = [
        (
            rule_id,
            ",".join(rule.determinant),
            rule.dependent,
            stats.n_violations / stats.n_rows,
        )
        for rule_id, (rule, stats) in enumerate(rules.items())
    ]
    n_violations = col("n_violations")
    n_evaluated = col("n_rows") - col("n_unsettled")
    exceeds_threshold = (
        n_violations * max_error.denominator > n_evaluated * max_error.numerator
    )
    return counts.join(
        broadcast(literal_frame(recent.sparkSession, rule_rows, _RULES_SCHEMA)), "rule"
    ).select(
        "determinant",
        "dependent",
        *counts.drop("rule").columns,
        try_divide(n_violations, n_evaluated).alias("error_rate"),
        "usual_error_rate",
        (exceeds_threshold & (n_evaluated >= MIN_EVALUATED_ROWS)).alias("broken"),
    )
