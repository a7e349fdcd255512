"""Maintain a single ledger of data quality violations across all tables."""

from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairfunnel.functions.clock import to_utc
from fairfunnel.operators.constraints import Tables
from fairfunnel.operators.rules import RuleSet, update_violation_ledger
from fairfunnel.plans.layout import DAY, period_start
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import APPEND, Store

VIOLATIONS, RULES = "dq_violation", "dq_rule"


def record_rule_runs(
    store: Store,
    catalogue: RuleSet,
    run_times: Iterable[datetime],
    get_tables_as_of: Callable[[datetime], Tables],
) -> DataFrame:
    """Evaluate the rules against the tables as of each run time and return the ledger entries for those rules.

    Resolved violations are partitioned by resolution week, so a run reads and rewrites only the
    open ones. A run is skipped if every rule has already been evaluated at or after its run time.
    """
    rule_names = [rule.name for rule in catalogue.rules]
    is_in_catalogue = col("rule_name").isin(rule_names)
    for run_at in sorted(map(to_utc, run_times)):
        last_runs = store.notes.get("rules_tested_at", {})
        if all(
            name in last_runs and datetime.fromisoformat(last_runs[name]) >= run_at
            for name in rule_names
        ):
            continue
        with scratch_folder(store.spark) as scratch_dir, store.commit(
            "quality-run"
        ) as commit:
            violations, rules = materialize(
                catalogue.offenders(get_tables_as_of(run_at)), into=scratch_dir
            ), catalogue.to_table(store.spark)
            if commit.has(VIOLATIONS):
                unresolved = commit.read(VIOLATIONS, [date.max])
                updated = update_violation_ledger(
                    unresolved.filter(is_in_catalogue),
                    violations,
                    run_at,
                    commit.number,
                )
                entries = updated.unionByName(unresolved.filter(~is_in_catalogue))
                rules = rules.unionByName(
                    commit.read(RULES).filter(~col("name").isin(rule_names))
                )
            else:
                entries = update_violation_ledger(
                    None, violations, run_at, commit.number
                )
            # A run writes to at most two partitions, so there is no need to repartition first.
            output_rows = entries.withColumn(DAY, period_start("resolved_at", "week"))
            commit.write(VIOLATIONS, output_rows, APPEND, replacing=[date.max])
            commit.write(RULES, rules)
            commit.notes["rules_tested_at"] = last_runs | dict.fromkeys(
                rule_names, run_at.isoformat()
            )
    return store.read(VIOLATIONS).filter(is_in_catalogue)
