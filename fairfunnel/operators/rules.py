"""User-defined data quality rules, and a ledger of the records that violate them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fairfunnel.functions.arithmetic import ratio
from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.operators.constraints import Tables
from fairfunnel.plans.frames import literal_frame, union_all
from fairfunnel.plans.ranking import bucket_base_key, surrogate_key_in_bucket
from fairfunnel.plans.skew import route_by_skew
from fairfunnel.policy import QUALITY_DIMENSIONS, SEVERITIES
from fairfunnel.schemas import RULE_SCHEMA


@dataclass(frozen=True)
class Rule:
    """A quality rule: ``sql_test`` is true for violating rows, and ``threshold`` is the maximum percentage allowed.

    Rules used in the ledger also need ``table_name`` and ``row_key``, a SQL expression that identifies a record
    in that table. Their tests may contain subqueries on other tables.

    The test is Spark SQL and runs with the job's privileges, so treat a rule catalogue as trusted code.
    """

    name: str
    dimension: str
    severity: str
    sql_test: str
    threshold: float = 0.0
    table_name: str | None = None
    row_key: str | None = None


class RuleSet:
    """A validated set of rules that is evaluated in a single pass over the data."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        if errors := list(self._problems()):
            raise ValueError(f"invalid rule catalogue: {'; '.join(errors)}")

    def _problems(self) -> Iterable[str]:
        if not self.rules:
            yield "it has no rules"
        for name, count in Counter(rule.name for rule in self.rules).items():
            if count > 1:
                yield f"the name {name} is repeated"
        for rule in self.rules:
            if not rule.name or not rule.sql_test:
                yield "a rule lacks its name or test"
            if rule.dimension not in QUALITY_DIMENSIONS:
                yield f"{rule.name} has the unknown dimension {rule.dimension}"
            if rule.severity not in SEVERITIES:
                yield f"{rule.name} has the unknown severity {rule.severity}"
            if not 0 <= rule.threshold <= 100:
                yield f"{rule.name} has a threshold that is no percentage"

    @classmethod
    def from_table(cls, rules: DataFrame) -> RuleSet:
        """Load user-defined rules from a DataFrame. A null threshold allows no violations."""
        return cls(
            Rule(*row)
            for row in rules.select(*RULE_SCHEMA.names)
            .fillna({"threshold": 0})
            .collect()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame, to be stored alongside their violations."""
        return literal_frame(spark, map(astuple, self.rules), RULE_SCHEMA).coalesce(1)

    def evaluate(self, rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per group and rule with the violation count, its ``pct`` and whether the rule ``passed``."""

        def build_result_struct(rule: Rule) -> Column:
            n_total = F.count("*")
            n_violations = count_if(expr(rule.sql_test))
            return struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.severity).alias("severity"),
                lit(float(rule.threshold)).alias("threshold"),
                n_total.alias("n_total"),
                n_violations.alias("n_violations"),
                ratio(n_violations * 100, n_total).alias("pct"),
                (n_violations * 100 <= n_total * Decimal(str(rule.threshold))).alias(
                    "passed"
                ),
            )

        results = rows.groupBy(*group_cols).agg(
            array(*map(build_result_struct, self.rules)).alias("outcomes")
        )
        return results.select(*group_cols, inline("outcomes"))

    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per ``rule_name`` and violating row, with its ``table_name`` and ``row_pk``.

        A table's rules share one scan, but a rule with a subquery gets its own, which Spark can plan as a join.
        """
        if invalid_names := [
            rule.name
            for rule in self.rules
            if rule.table_name not in tables or not rule.row_key
        ]:
            raise ValueError(
                f"these rules lack a known table or a row key: {', '.join(invalid_names)}"
            )
        rules_by_scan = defaultdict(list)
        for rule in self.rules:
            has_subquery = re.search(r"\bSELECT\b", rule.sql_test, re.IGNORECASE)
            rules_by_scan[
                rule.table_name, rule.row_key, has_subquery and rule.name
            ].append(rule)
        return union_all(
            _scan_for_violations(rules, tables) for rules in rules_by_scan.values()
        )


def _scan_for_violations(rules: Sequence[Rule], tables: Tables) -> DataFrame:
    """Evaluate rules that share a table and row key, exposing every table as a CTE under its own name."""
    first_rule = rules[0]
    predicates = [f"({rule.sql_test})" for rule in rules]
    flags_sql = ", ".join(predicates) if len(rules) > 1 else "true"
    scan_sql = f"SELECT string({first_rule.row_key}), array({flags_sql}) FROM {first_rule.table_name} WHERE {' OR '.join(predicates)}"
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    statement = f"WITH {ctes} {scan_sql.replace('{', '{{').replace('}', '}}')}"
    flagged = (
        tables[first_rule.table_name]
        .sparkSession.sql(statement, **tables)
        .toDF("row_pk", "verdicts")
    )
    failed_rules = F.filter(
        lit([rule.name for rule in rules]), lambda _, i: col("verdicts")[i]
    )
    return flagged.select(
        explode(failed_rules).alias("rule_name"),
        lit(first_rule.table_name).alias("table_name"),
        "row_pk",
    )


def update_violation_ledger(
    open_entries: DataFrame | None,
    violations: DataFrame,
    run_at: datetime,
    run_number: int,
) -> DataFrame:
    """Merge a run's violations into the open ledger entries, and return both the existing and the new entries.

    A violation without an open entry gets a new one, and an open entry whose record now passes is resolved.
    Violations may contain duplicates. One shuffle and one sort deduplicate them, match existing entries and assign
    IDs to new ones. Both inputs should be materialized.
    """
    key_cols = violations.columns
    null_timestamp = lit(None).cast("timestamp")
    rows = violations.fillna("").withColumns(
        {"violation_id": lit(None).cast("bigint"), "captured_at": null_timestamp}
    )
    if open_entries is not None:
        rows = rows.unionByName(open_entries.select(*rows.columns))
    bucket_window = Window.partitionBy("_cell").orderBy(
        *key_cols, asc_nulls_last("violation_id")
    )
    key = struct(*key_cols)
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new = isnull("violation_id")
    adjacent_keys = {
        "_is_repeat": lag(key).over(bucket_window),
        "_is_repeated": lead(key).over(bucket_window),
    }

    def merge_entries(subset: DataFrame) -> DataFrame:
        flagged = subset.withColumns(
            {
                name: other_key.eqNullSafe(key)
                for name, other_key in adjacent_keys.items()
            }
        )
        entries = flagged.filter("NOT _is_repeat").withColumn(
            "_rank", count_if(is_new).over(cumulative_window)
        )
        return entries.select(
            coalesce(
                "violation_id", surrogate_key_in_bucket(col("_cell"), col("_rank"))
            ).alias("violation_id"),
            *key_cols,
            coalesce("captured_at", timestamp_literal(run_at)).alias("captured_at"),
            when(~is_new & ~col("_is_repeated"), timestamp_literal(run_at)).alias(
                "resolved_at"
            ),
        )

    bucketed = rows.withColumn("_cell", bucket_base_key(key_cols, lit(run_number)))
    return route_by_skew(
        bucketed,
        ["_cell"],
        ordinary=merge_entries,
        hot=lambda subset, _: merge_entries(subset.distinct()),
    )
