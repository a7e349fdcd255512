"""The fourteen standard data quality checks for the event log."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fairfunnel.functions.arithmetic import rounded_ratio, total
from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.formats import matches_fully
from fairfunnel.functions.validation import holds
from fairfunnel.operators.duplicates import repeats
from fairfunnel.operators.fairness import aggregate_cohort_activity, with_impact_verdict
from fairfunnel.plans.frames import literal_frame, union_all
from fairfunnel.plans.skew import skew_join
from fairfunnel.policy import (
    EVENT_TYPES,
    FOUR_FIFTHS,
    NEAR_DUPLICATE_SECONDS,
    SEVERITIES,
)
from fairfunnel.sources.scratch import materialize

# A dotted code with two or more levels. Possessive quantifiers avoid deep recursion on very long codes.
_DOTTED_CODE_PATTERN = r"[a-z0-9_]++(?:\.[a-z0-9_]++)++"


@dataclass(frozen=True)
class CheckMetadata:
    """The labels, description and remediation shown for a check in the report."""

    column_name: str
    dimension: str
    severity: str
    description: str
    remediation: str
    table_name: str = "ecommerce_events"


# Order matters: it determines each check's 1-based rule number.
CHECKS = {
    "null_category": CheckMetadata(
        "category_code",
        "Completeness",
        "High",
        "The event has no category code, so category reports leave it out.",
        "Run backfill_category, which fills codes from the category id or marks them unmapped.",
    ),
    "null_brand": CheckMetadata(
        "brand",
        "Completeness",
        "Medium",
        "The event names no brand.",
        "Run canonicalize_products; only unbranded products should be left without one.",
    ),
    "empty_session": CheckMetadata(
        "user_session",
        "Completeness",
        "High",
        "The session id is missing or empty, so the event belongs to no visit.",
        "Quarantine such events, and have devices create the id before they report anything.",
    ),
    "exact_duplicates": CheckMetadata(
        "(whole event)",
        "Uniqueness / Idempotency",
        "High",
        "The same event was delivered again and would be counted twice.",
        "Load through the fact table, which stores each event hash once.",
    ),
    "near_duplicates": CheckMetadata(
        "event_time",
        "Uniqueness / Idempotency",
        "Medium",
        "A user repeated an action on a product in under a second. Exact copies count here too.",
        "Run debounce_events or stream_debounce to keep one event per burst.",
    ),
    "invalid_event_type": CheckMetadata(
        "event_type",
        "Validity",
        "Critical",
        "The type is missing or is none of the four known ones.",
        "Quarantine such events and correct the client that sends them.",
    ),
    "negative_price": CheckMetadata(
        "price",
        "Validity",
        "Critical",
        "The price is below zero.",
        "Quarantine such events; the fact table refuses them.",
    ),
    "zero_price": CheckMetadata(
        "price",
        "Validity",
        "High",
        "The price is zero, which may mean either free or unknown.",
        "Quarantine such events unless the catalogue marks the product as free.",
    ),
    "future_events": CheckMetadata(
        "event_time",
        "Timeliness",
        "Medium",
        "The event is dated after the time of this report, which points to a wrong device clock.",
        "Quarantine events that are more than five minutes ahead.",
    ),
    "category_format": CheckMetadata(
        "category_code",
        "Validity",
        "Low",
        "The code is not a lower-case dotted path of at least two levels.",
        "Have a steward work through taxonomy_curation_queue.",
    ),
    "category_conflicts": CheckMetadata(
        "product_id, category_code",
        "Consistency",
        "High",
        "The events of one product disagree on its category.",
        "Take the category from the product master; product_attribute_conflicts lists the cases.",
    ),
    "brand_conflicts": CheckMetadata(
        "product_id, brand",
        "Consistency",
        "Medium",
        "The events of one product disagree on its brand.",
        "Take the brand from the product master; product_attribute_conflicts lists the cases.",
    ),
    "fairness": CheckMetadata(
        "price, event_type",
        "Accuracy (Fairness)",
        "Critical",
        "Views by users in majority-minority areas, who would bear any bias in what is shown.",
        "Remove geographic features, retrain, and release only through model_deployment_gate.",
        table_name="recommender_exposure",
    ),
    "orphan_events": CheckMetadata(
        "user_id",
        "Consistency",
        "Medium",
        "The event's user is unknown or has no location.",
        "Keep and flag such events; fairness audits leave them out instead of guessing an area.",
    ),
}


def _build_finding(
    check: str, n_violations: Column, n_total: Column, detail: Column | None = None
) -> Column:
    return struct(
        lit(check).alias("check"),
        n_violations.alias("n_violations"),
        n_total.alias("n_total"),
        lit(detail).cast("string").alias("detail"),
    )


def _aggregate_findings(
    df: DataFrame, counts: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Aggregate to one row per check, given its violation count and total count expressions."""
    findings = array(
        *(_build_finding(check, *count_exprs) for check, count_exprs in counts.items())
    )
    return df.agg(findings.alias("findings")).select(inline("findings"))


def _aggregate_by_product(
    events: DataFrame, violations: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Compute each product's event count ``n``, violation counts, and category and brand conflict flags.

    ``extra_aggs`` aggregate over a product's distinct ``category_code`` values, each with its own ``n``.
    """
    # Hash the brand: min/max on a string makes Spark sort all events, while min/max on a number does not.
    brand_hash = when(isnotnull("brand"), xxhash64("brand"))
    per_code = events.groupBy("product_id", "category_code").agg(
        count("*").alias("n"),
        F.min(brand_hash).alias("lowest_brand"),
        F.max(brand_hash).alias("highest_brand"),
        *(count_if(cond).alias(check) for check, cond in violations.items()),
    )
    return per_code.groupBy("product_id").agg(
        (count("category_code") > 1).alias("category_conflicts"),
        (F.min("lowest_brand") != F.max("highest_brand")).alias("brand_conflicts"),
        *(F.sum(name).alias(name) for name in ("n", *violations)),
        *extra_aggs,
    )


def _conflict_count_aggs() -> dict[str, tuple[Column, Column]]:
    has_product_id = isnotnull("product_id")
    checks = ("category_conflicts", "brand_conflicts")
    return {
        check: (count_if(has_product_id & col(check)), count_if(has_product_id))
        for check in checks
    }


def check_values(events: DataFrame, as_of: datetime) -> DataFrame:
    """Run the eight row-level checks and those of :func:`check_attribute_conflicts` in one pass."""
    violations = {
        "null_category": isnull("category_code"),
        "null_brand": isnull("brand"),
        "empty_session": ~holds(col("user_session") != ""),
        "invalid_event_type": ~holds(col("event_type").isin(*EVENT_TYPES)),
        "negative_price": col("price") < 0,
        "zero_price": col("price") == 0,
        "future_events": col("event_time") > timestamp_literal(as_of),
    }
    is_malformed = ~matches_fully("category_code", _DOTTED_CODE_PATTERN)
    has_code = isnotnull("category_code")
    code_aggs = total("n", is_malformed).alias("n_malformed"), total(
        "n", has_code
    ).alias("n_coded")
    counts = {check: (total(check), total("n")) for check in violations}
    counts["category_format"] = (total("n_malformed"), total("n_coded"))
    return _aggregate_findings(
        _aggregate_by_product(events, violations, *code_aggs),
        counts | _conflict_count_aggs(),
    )


def check_duplicates(events: DataFrame) -> DataFrame:
    """Count exact duplicates after the first occurrence, and near duplicates under a second after a matching event."""
    violations = {
        "exact_duplicates": col("is_copy"),
        "near_duplicates": col("gap_seconds") < NEAR_DUPLICATE_SECONDS,
    }
    return _aggregate_findings(
        repeats(events),
        {check: (count_if(cond), count("*")) for check, cond in violations.items()},
    )


def check_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Count the products with more than one category code, and those with more than one brand."""
    return _aggregate_findings(
        _aggregate_by_product(events, {}), _conflict_count_aggs()
    )


def check_locations(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Count events without a location, and report the fairness finding with its disparate-impact ratio."""
    ratio_msg = concat(
        lit("The disparate-impact ratio is "),
        col("di_ratio").cast("decimal(28,3)").cast("string"),
        lit(f" against a threshold of {FOUR_FIFTHS:.2f}, a conversion shortfall of "),
        col("shortfall_pct").cast("decimal(28,0)").cast("string"),
        lit("%."),
    )
    undefined_msg = lit(
        "The disparate-impact ratio and shortfall are undefined: the low cohort's rate is 0."
    )
    findings = array(
        _build_finding(
            "fairness",
            col("views_high"),
            col("n_pairs"),
            coalesce(ratio_msg, undefined_msg),
        ),
        _build_finding("orphan_events", col("n_orphans"), col("n_events")),
    )
    return with_impact_verdict(aggregate_cohort_activity(events, locations)).select(
        inline(findings)
    )


def rank_issues(issues: DataFrame) -> DataFrame:
    """Rank the rows of a small report from 1: highest severity first, then highest ``pct``, then rule number."""
    severity_rank = array_position(lit(list(SEVERITIES)), col("severity"))
    entry = struct(
        severity_rank, -col("pct"), "rule_no", struct(*issues.columns).alias("issue")
    )
    ranked = issues.agg(sort_array(collect_list(entry)).alias("entries"))
    numbered = ranked.select(posexplode("entries.issue").alias("index", "issue"))
    return numbered.select((col("index") + 1).alias("position"), "issue.*")


def run_quality_checks(
    events: DataFrame, locations: DataFrame, as_of: datetime
) -> DataFrame:
    """Run all checks and return one ranked row per check, including those without violations."""
    findings = union_all(
        [
            check_values(events, as_of),
            check_duplicates(events),
            check_locations(events, locations),
        ]
    )
    metadata = literal_frame(
        events.sparkSession,
        [
            (rule_no, name, *astuple(check))
            for rule_no, (name, check) in enumerate(CHECKS.items(), start=1)
        ],
        "rule_no int, check string, column_name string, dimension string, severity string, "
        "description string, remediation string, table_name string",
    )
    issues = findings.join(metadata, "check").withColumns(
        {
            "pct": coalesce(
                rounded_ratio(col("n_violations") * 100, "n_total", 4), lit(0.0)
            ),
            "description": concat_ws(" ", "description", "detail"),
        }
    )
    return rank_issues(issues).select(
        "rule_no",
        "position",
        "table_name",
        "column_name",
        "dimension",
        "severity",
        "n_violations",
        "n_total",
        "pct",
        "description",
        "remediation",
    )


def find_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Return each product's conflicting category codes and brands, with their first and last seen times."""
    key_cols = ["product_id", "attribute"]
    value_stats = materialize(
        events.filter(isnotnull("product_id"))
        .unpivot(
            ["product_id", "event_time"],
            ["category_code", "brand"],
            "attribute",
            "value",
        )
        .filter(isnotnull("value"))
        .groupBy(*key_cols, "value")
        .agg(
            count("*").alias("n_events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    distinct_counts = value_stats.groupBy(*key_cols).agg(count("*").alias("n_values"))
    return skew_join(
        value_stats, distinct_counts.filter(col("n_values") > 1), key_cols, "inner"
    )
