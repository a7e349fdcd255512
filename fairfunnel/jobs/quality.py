"""Data quality checks and violation tracking for the raw input tables."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairfunnel import reports
from fairfunnel.functions.clock import timestamp_literal, to_utc, utc_day
from fairfunnel.functions.formats import EMAIL, ZIP5, is_banned_feature, matches_fully
from fairfunnel.functions.validation import all_not_null
from fairfunnel.operators import (
    dependencies,
    duplicates,
    enrichment,
    learned_rules,
    quality,
)
from fairfunnel.operators.constraints import (
    UNIQUE,
    CheckConstraints,
    ForeignKey,
    UniqueKey,
    Tables,
)
from fairfunnel.operators.dimensions import get_current_profiles
from fairfunnel.operators.funnels import measure_duplicate_inflation
from fairfunnel.operators.identity import find_linked_users
from fairfunnel.operators.rules import RuleSet, Rule
from fairfunnel.plans.frames import run_concurrently, records, union_all
from fairfunnel.policy import AS_OF, CLOCK_TOLERANCE, EVENT_TYPES, MAX_RANK
from fairfunnel.schemas import ACTION_COLUMNS, EVENT_COLUMNS, TABLES
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Commit, Store
from fairfunnel.warehouse.violation_ledger import record_rule_runs

LEDGER_RUNS = 4
LEDGER_INTERVAL = timedelta(weeks=2)
DRIFT_PERIOD = timedelta(weeks=4)

# Warehouse key constraints, expressed on the raw source columns.
RAW_KEYS = (
    UniqueKey("user_location", ["user_id"]),
    UniqueKey("zip_reference", ["zip"]),
    UniqueKey("recommendation_log", ["rec_id"]),
    UniqueKey("feature_log", ["snapshot_id"]),
    UniqueKey("ecommerce_events", duplicates.IDEMPOTENCY_KEY, UNIQUE),
    UniqueKey("product_catalogue", ["sku"], UNIQUE),
    UniqueKey("account_changes", ["user_id", "changed_at"], UNIQUE),
    UniqueKey("model_versions", ["version_string"], UNIQUE),
)
RAW_FOREIGN_KEYS = {
    "event_product": ForeignKey("ecommerce_events", "product_id", "product_catalogue"),
    "event_user": ForeignKey("ecommerce_events", "user_id", "account_changes"),
    "location_zip": ForeignKey("user_location", "zip", "zip_reference"),
    "rec_product": ForeignKey("recommendation_log", "product_id", "product_catalogue"),
    "rec_model": ForeignKey("recommendation_log", "model_version_id", "model_versions"),
    "rec_session": ForeignKey(
        "recommendation_log", "session_uuid", "ecommerce_events", "user_session"
    ),
    "feature_rec": ForeignKey("feature_log", "rec_id", "recommendation_log"),
}

ACCOUNT_RULES = (
    Rule("email_format", "Validity", "Medium", rf"email NOT RLIKE r'\A{EMAIL}\z'"),
    Rule("zip5_format", "Validity", "Medium", rf"zip NOT RLIKE r'\A{ZIP5}\z'"),
)

# Timestamp column for each table's point-in-time filter in a quality run. Unlisted tables are read in full.
ARRIVAL_TIME_COLUMNS = {
    "ecommerce_events": "received_at",
    "account_changes": "received_at",
    "recommendation_log": "rec_timestamp",
}


def raw_checks(as_of: datetime) -> list[CheckConstraints]:
    """Return the warehouse's CHECK and NOT NULL constraints, expressed on the raw source columns."""
    conditions_by_table = {
        "ecommerce_events": {
            "event_type_enum": col("event_type").isin(*EVENT_TYPES),
            "price_not_negative": col("price") >= 0,
            "event_not_future": col("event_time")
            <= timestamp_literal(as_of + CLOCK_TOLERANCE),
            "event_not_null": all_not_null(*ACTION_COLUMNS, "price"),
        },
        "user_location": {"zip5_format": matches_fully("zip", ZIP5)},
        "account_changes": {"email_format": matches_fully("email", EMAIL)},
        "recommendation_log": {
            "rank_range": col("rank").between(1, MAX_RANK),
            "rec_not_future": col("rec_timestamp") <= timestamp_literal(as_of),
            "rec_not_null": all_not_null("user_id", "session_uuid", "rank"),
        },
        "feature_log": {"no_geo_features": ~is_banned_feature("feature_name")},
    }
    return [
        CheckConstraints(table, conditions)
        for table, conditions in conditions_by_table.items()
    ]


def event_rules(as_of: datetime) -> list[Rule]:
    """Return the default quality rules for incoming events, each with its maximum violation percentage."""
    return [
        Rule("null_category", "Completeness", "High", "category_code IS NULL", 30),
        Rule("null_brand", "Completeness", "Medium", "brand IS NULL", 15),
        Rule(
            "empty_session",
            "Completeness",
            "High",
            "coalesce(user_session, '') = ''",
            0.1,
        ),
        Rule(
            "invalid_type",
            "Validity",
            "Critical",
            f"coalesce(event_type, '') NOT IN {EVENT_TYPES}",
        ),
        Rule("negative_price", "Validity", "Critical", "price < 0"),
        Rule("zero_price", "Validity", "High", "price = 0", 0.2),
        Rule(
            "future_time",
            "Timeliness",
            "Medium",
            f"event_time > TIMESTAMP '{to_utc(as_of).isoformat()}'",
        ),
    ]


def ledger_rules() -> list[Rule]:
    """Return the default ledger rules for events and recommendations. In rule SQL, ``run_at`` is the run time."""
    event_key_sql = "array_join(array(string(unix_micros(event_time)), user_session, string(product_id), event_type), '|', '')"
    unknown_user_sql = (
        "user_id IS NOT NULL AND NOT EXISTS "
        "(SELECT * FROM (SELECT DISTINCT user_id AS known FROM account_changes) WHERE known = user_id)"
    )
    unknown_session_sql = (
        "session_uuid IS NOT NULL AND NOT EXISTS (SELECT * FROM "
        "(SELECT DISTINCT lower(user_session) AS known FROM ecommerce_events) WHERE known = lower(session_uuid))"
    )
    event_table_rules = [
        *(rule for rule in event_rules(AS_OF) if rule.name != "future_time"),
        Rule("future_time", "Timeliness", "Medium", "event_time > run_at"),
        Rule("unknown_user", "Consistency", "Medium", unknown_user_sql),
    ]
    rec_table_rules = [
        Rule("rank_range", "Validity", "High", f"rank NOT BETWEEN 1 AND {MAX_RANK}"),
        Rule("unknown_session", "Consistency", "Medium", unknown_session_sql),
    ]
    return [
        *(
            replace(rule, table_name="ecommerce_events", row_key=event_key_sql)
            for rule in event_table_rules
        ),
        *(
            replace(rule, table_name="recommendation_log", row_key="rec_id")
            for rule in rec_table_rules
        ),
    ]


def _backfill_run_times(as_of: datetime) -> list[datetime]:
    return [as_of - i * LEDGER_INTERVAL for i in range(LEDGER_RUNS)]


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the 14 data quality checks and write the results, sorted by severity, to CSV and ``report.md``.

    The checks cover completeness, duplicates, validity, timeliness, consistency and fairness. Returns one
    row per check, including checks with no violations, with the violation count, violation percentage and
    remediation.
    """
    inputs = InputReader(spark, data_dir)
    with Store(spark, out_dir).commit("quality") as commit:
        issues_df = commit.write(
            "issues", quality.run_quality_checks(inputs.events, inputs.locations, as_of)
        )
        commit.write_csv(
            "issues", issues_df.coalesce(1).sortWithinPartitions("position")
        )
        sorted_issues = sorted(records(issues_df), key=lambda issue: issue["position"])
        commit.write_text("report.md", reports.render_quality_summary(sorted_issues))
        commit.notes["rules_per_severity"] = reports.rules_per_severity(sorted_issues)
    return commit.store.read("issues")


def exact_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were delivered more than once.

    Exact duplicates match on all nine event columns. The time between their first and last arrival
    indicates how long deduplication state must be retained.
    """
    return duplicates.exact_duplicates(InputReader(spark, data_dir).events)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous event per user, product and event type, and flag near duplicates.

    A gap under one second is flagged as ``near_duplicate``, which includes exact duplicates. The gap is null
    for the first event in each group and for events with a null user, product, event type or event time.
    """
    return duplicates.with_gaps(
        InputReader(spark, data_dir).events.select(*duplicates.BURST_KEY, "event_time")
    )


def funnel_before_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact and near duplicates inflate the funnel metrics.

    Returns counts and rates for three variants: ``raw``, ``deduplicated`` (exact duplicates removed) and
    ``debounced`` (one event per burst).
    """
    return measure_duplicate_inflation(InputReader(spark, data_dir).events)


def flag_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, flagging those whose user has no location record as orphans.

    Orphans are excluded from fairness metrics but included in volume and revenue metrics. Events with a
    null user are also orphans.
    """
    inputs = InputReader(spark, data_dir)
    return enrichment.flag_orphans(
        inputs.events.select(*ACTION_COLUMNS), inputs.locations
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of events with no matching user location, which fairness audits exclude."""
    inputs = InputReader(spark, data_dir)
    return enrichment.find_orphan_events(inputs.events, inputs.locations)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose events have conflicting category codes or brands, with each conflicting value.

    The count and time range of each value help a data steward distinguish a re-tagged product from an
    occasional misspelling.
    """
    return quality.find_attribute_conflicts(InputReader(spark, data_dir).events)


def shared_session_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user ids linked by shared sessions.

    A session should have one user, but kiosks and shared devices link users transitively. Returns each
    linked user with their group id (its lowest user id), the group size and their shared session count.
    """
    return find_linked_users(InputReader(spark, data_dir).events)


def check_constraint_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Validate the raw inputs against the CHECK and NOT NULL constraints, and publish the violating rows.

    Use this before a load to see which rows the warehouse would reject. Returns one row per constraint.
    As in SQL, nulls pass CHECK constraints.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)

    def write_violations(commit: Commit, checks: CheckConstraints) -> None:
        violations_df = checks.offenders(inputs).hint("rebalance")
        commit.write(
            f"{checks.table}_offenders",
            violations_df,
            restricted="email" in violations_df.columns,
        )

    def summarise_violations(checks: CheckConstraints) -> DataFrame:
        n_rows = lit(inputs[checks.table].count()).cast("bigint")
        return checks.summary(store.read(f"{checks.table}_offenders")).withColumn(
            "n_rows", n_rows
        )

    with store.commit("checks") as commit:
        run_concurrently(
            spark,
            *(
                partial(write_violations, commit, checks)
                for checks in raw_checks(as_of)
            ),
        )
    summaries = run_concurrently(
        spark, *(partial(summarise_violations, checks) for checks in raw_checks(as_of))
    )
    return union_all(summaries).select(
        "constraint_name", "table_name", "n_rows", "n_violations", "passed"
    )


def unique_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate primary and unique keys on the raw inputs, and publish the duplicate and null keys.

    Returns one row per table. Nulls violate a primary key but not a unique key.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit("keys") as commit:
        commit.write_all(
            **{f"{key.table}_keys": key.irregular(inputs) for key in RAW_KEYS}
        )
    return union_all(key.summary(store.read(f"{key.table}_keys")) for key in RAW_KEYS)


def foreign_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check referential integrity, and publish each unmatched foreign key value with its row count.

    References to products, users, ZIP codes, sessions, models and recommendations are checked on their raw
    values. Returns one row per foreign key. Null foreign keys pass.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)

    def summarise_violations(name: str, key: ForeignKey) -> DataFrame:
        n_checked = lit(key.checked(inputs).count()).cast("bigint").alias("n_checked")
        return key.summary(store.read(f"{name}_missing")).select(
            lit(name).alias("constraint_name"), n_checked, "*"
        )

    with store.commit("foreign-keys") as commit:
        commit.write_all(
            **{
                f"{name}_missing": key.offenders(inputs)
                for name, key in RAW_FOREIGN_KEYS.items()
            }
        )
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(summarise_violations, *item)
                for item in RAW_FOREIGN_KEYS.items()
            ),
        )
    )


def rule_catalogue_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    rules: Iterable[Rule] | None = None,
) -> DataFrame:
    """Evaluate data quality rules against the events received each day.

    Each rule has a SQL predicate that matches violating events and a maximum violation percentage.
    Returns one row per rule and UTC arrival date. When run from the command line, the job fails if any
    rule fails.
    """
    rule_set = RuleSet(event_rules(as_of) if rules is None else rules)
    return rule_set.evaluate(
        InputReader(spark, data_dir).events.withColumn("day", utc_day("received_at")),
        ["day"],
    )


def violation_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    rules: Iterable[Rule] = ACCOUNT_RULES,
    runs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Maintain a ledger of account rule violations, marking each as resolved once the account is fixed.

    Each run evaluates only the changes received by its run time. By default, a new ledger is backfilled with
    four runs at two-week intervals ending at ``as_of``. Runs at or before the last recorded run are skipped.
    """
    changes_df = InputReader(spark, data_dir).account_changes
    rule_set = RuleSet(
        replace(rule, table_name="account", row_key="user_id") for rule in rules
    )

    def get_tables_as_of(run_at: datetime) -> Tables:
        received_df = changes_df.filter(col("received_at") <= timestamp_literal(run_at))
        return {
            "account": get_current_profiles(
                received_df, "email", "full_name", "phone", "zip"
            )
        }

    ledger_df = record_rule_runs(
        Store(spark, out_dir),
        rule_set,
        runs or _backfill_run_times(as_of),
        get_tables_as_of,
    )
    user_id = col("row_pk").cast("bigint").alias("user_id")
    return ledger_df.select(
        "violation_id", "rule_name", user_id, "captured_at", "resolved_at"
    )


def cross_table_violation_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    rules: Iterable[Rule] | None = None,
    runs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Maintain a single ledger of rule violations across input tables, keyed by table name and row key.

    Each rule specifies its table and row key, so covering another table only requires a new rule. A key fails
    if any of its rows fails, and its entry is resolved by the first run in which it passes. Runs are scheduled
    and skipped as in ``violation_ledger``, and both jobs can share the same stored ledger.
    """
    inputs = InputReader(spark, data_dir)
    rule_set = RuleSet(ledger_rules() if rules is None else rules)
    referenced_tables = [
        name
        for name in TABLES
        if any(name in f"{rule.table_name} {rule.sql_test}" for rule in rule_set.rules)
    ]

    def get_tables_as_of(run_at: datetime) -> Tables:
        tables = {
            name: inputs[name].withColumn("run_at", timestamp_literal(run_at))
            for name in referenced_tables
        }
        return {
            name: df.filter(
                col(ARRIVAL_TIME_COLUMNS.get(name, "run_at")) <= col("run_at")
            )
            for name, df in tables.items()
        }

    return record_rule_runs(
        Store(spark, out_dir),
        rule_set,
        runs or _backfill_run_times(as_of),
        get_tables_as_of,
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover approximate functional dependencies between event columns, such as product -> brand.

    Returns each minimal set of up to three columns that determines another column in at least 95% of rows. These
    are candidates for quality rules, and indicate which attributes should be normalised into a dimension.
    """
    return dependencies.discover_minimal_dependencies(
        InputReader(spark, data_dir).events.select(*EVENT_COLUMNS)
    )


def dependency_drift(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Learn functional dependency rules from historical events, and report daily drift in recent events.

    The dependencies and each key's expected value are learned from events received more than four weeks before
    ``as_of``. A rule is ``broken`` on a later UTC arrival date if it applies to at least 20 rows and more than
    5% of them violate it. This detects upstream mapping changes that row-level validation would miss.
    """
    events_df = InputReader(spark, data_dir).events
    is_recent = col("received_at") >= timestamp_literal(as_of - DRIFT_PERIOD)
    baseline_df = events_df.filter(~is_recent).select(*EVENT_COLUMNS)
    rules = learned_rules.learn_rules(baseline_df)
    return learned_rules.compute_daily_drift(
        baseline_df, events_df.filter(is_recent), utc_day("received_at"), rules
    )
