"""Discover approximate functional dependencies between the columns of a table.

A dependency's error is the fraction of rows that must be removed for it to hold exactly (Huhtala, Kärkkäinen, Porkka and
Toivonen, 1999). Violations summed over disjoint blocks are a lower bound for the whole table, so one full scan
prunes most candidates without shuffling the rows. The rest are measured exactly. Candidates with the same
highest-cardinality determinant column share one shuffle on that column, so the table is shuffled at most once per
column rather than once per candidate.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.majorities import COUNTS_SCHEMA, count_minority_rows
from fairfunnel.plans.skew import find_hot_keys
from fairfunnel.plans.workers import coalesce_batches, ship_package

MAX_ERROR = Fraction(1, 20)

# Limit the grouping sets per scan to bound the shuffle size.
_SETS_PER_SCAN = 48
_BLOCK_BYTES, _ROWS_PER_TASK = 8 << 20, 500_000

# For these types, as for uncollated strings, Spark equality is equivalent to bytewise equality.
_BYTE_COMPARABLE_TYPES = (
    IntegralType,
    DecimalType,
    BooleanType,
    DateType,
    TimestampType,
    BinaryType,
)


class Dependency(NamedTuple):
    """A functional dependency: rows with equal ``determinant`` values have the same ``dependent`` value."""

    determinant: tuple[str, ...]
    dependent: str

    @property
    def columns(self) -> frozenset[str]:
        return frozenset([*self.determinant, self.dependent])

    def implies(self, other: "Dependency") -> bool:
        return self.dependent == other.dependent and self.columns <= other.columns


class DependencyStats(NamedTuple):
    """Row, distinct determinant and violation counts, excluding rows with a null in the dependency's columns."""

    n_rows: int
    n_groups: int
    n_violations: int

    def holds(self, max_error: Fraction) -> bool:
        return self.n_rows > 0 and self.n_violations <= max_error * self.n_rows


def measure_dependencies(
    table: DataFrame, candidates: Iterable[Dependency]
) -> dict[Dependency, DependencyStats]:
    """Compute statistics for each candidate with non-null rows. Candidates on the same columns share a grouping set.

    Tolerates skew, but shuffles each candidate's distinct rows, so it suits few candidates or low cardinality.
    """
    by_columns = defaultdict(list)
    for candidate in candidates:
        by_columns[candidate.columns].append(candidate)
    candidate_groups = list(by_columns.values())
    stats = {}
    for start in range(0, len(candidate_groups), _SETS_PER_SCAN):
        stats |= _measure_in_one_scan(
            table, candidate_groups[start : start + _SETS_PER_SCAN]
        )
    return stats


def _measure_in_one_scan(
    table: DataFrame, candidate_groups: Sequence[Sequence[Dependency]]
) -> dict[Dependency, DependencyStats]:
    """Compute statistics in three aggregations. Each pre-aggregates before its shuffle, so hot keys cause no skew."""
    names = sorted(set().union(*(group[0].columns for group in candidate_groups)))
    aliases = {name: f"c{index}" for index, name in enumerate(names)}
    bits = {name: 1 << len(names) - 1 - index for index, name in enumerate(names)}

    def get_grouping_id(columns: frozenset[str]) -> int:
        return sum(bit for name, bit in bits.items() if name not in columns)

    aliased = table.select(
        *(table[name].alias(alias) for name, alias in aliases.items())
    )
    grouping_sets = [
        [aliases[name] for name in sorted(group[0].columns)]
        for group in candidate_groups
    ]
    null_mask = sum(
        isnull(aliases[name]).cast("long") * bit for name, bit in bits.items()
    )
    counts = aliased.groupingSets(grouping_sets, *aliased.columns).agg(
        grouping_id().alias("absent"), count("*").alias("n")
    )
    dependents = map_from_arrays(
        lit([get_grouping_id(group[0].columns) for group in candidate_groups]).cast(
            "array<long>"
        ),
        array(
            *(
                lit([candidate.dependent for candidate in group])
                for group in candidate_groups
            )
        ),
    )
    exploded = counts.filter(null_mask == col("absent")).withColumn(
        "dependent", explode(dependents[col("absent")])
    )
    determinant_cols = (
        when(col("dependent") != name, col(alias)) for name, alias in aliases.items()
    )
    determinant_counts = exploded.groupBy("absent", "dependent", *determinant_cols).agg(
        F.sum("n").alias("n"), F.max("n").alias("n_kept")
    )
    totals = determinant_counts.groupBy("absent", "dependent").agg(
        F.sum("n"), count("*"), F.sum(col("n") - col("n_kept"))
    )
    by_id = {
        (get_grouping_id(candidate.columns), candidate.dependent): candidate
        for group in candidate_groups
        for candidate in group
    }
    return {by_id[row[:2]]: DependencyStats(*row[2:]) for row in totals.collect()}


def _count_blocks(
    candidates: Sequence[Dependency],
    n_bytes: int,
    key: str | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return count_minority_rows(candidates, coalesce_batches(batches, n_bytes, key))


def _sum_over_blocks(
    rows: DataFrame, candidates: Iterable[Dependency], sort_key: str | None = None
) -> dict[Dependency, DependencyStats]:
    """Sum per-block statistics. The result is exact if the rows are partitioned and sorted by a determinant column."""
    if not (candidates := sorted(candidates)):
        return {}
    ship_package(rows.sparkSession)
    projected = rows.select(
        *sorted(set().union(*(candidate.columns for candidate in candidates)))
    )
    counts = projected.mapInArrow(
        partial(_count_blocks, candidates, _BLOCK_BYTES, sort_key), COUNTS_SCHEMA
    )
    totals = counts.groupBy("number").sum(*counts.columns[1:])
    return {
        candidates[index]: DependencyStats(*stats) for index, *stats in totals.collect()
    }


def _prune_implied(
    candidates: Iterable[Dependency], valid_deps: Iterable[Dependency]
) -> list[Dependency]:
    return [
        candidate
        for candidate in candidates
        if not any(dep.implies(candidate) for dep in valid_deps)
    ]


def _filter_byte_comparable(
    table: DataFrame, candidates: Iterable[Dependency]
) -> list[Dependency]:
    """Return candidates that can be counted in Arrow blocks. Spark handles floats, collated strings and nested types."""
    comparable_cols = {
        f.name
        for f in table.schema
        if isinstance(f.dataType, _BYTE_COMPARABLE_TYPES) or f.dataType == StringType()
    }
    return [
        candidate for candidate in candidates if candidate.columns <= comparable_cols
    ]


def _validate_candidates_by_key(
    table: DataFrame,
    key: str,
    candidates: Sequence[Dependency],
    n_partitions: int,
    max_error: Fraction,
) -> dict[Dependency, DependencyStats]:
    """Validate candidates that all have ``key`` in their determinant, aggregating hot keys separately to avoid skew."""
    non_null_rows = table.filter(isnotnull(key))
    valid_deps = {}
    hot_keys = find_hot_keys(non_null_rows, [key], n_partitions)
    non_skewed_rows = (
        (non_null_rows.filter(~hot_keys.covers) if hot_keys else non_null_rows)
        .repartition(n_partitions, key)
        .sortWithinPartitions(key)
    )
    block_stats = _sum_over_blocks(
        non_skewed_rows, _filter_byte_comparable(table, candidates), key
    )
    for width in sorted({len(candidate.determinant) for candidate in candidates}):
        level_candidates = _prune_implied(
            (dep for dep in candidates if len(dep.determinant) == width), valid_deps
        )
        remaining_stats = measure_dependencies(
            non_null_rows, (dep for dep in level_candidates if dep not in block_stats)
        )
        if hot_keys:
            remaining_stats |= measure_dependencies(
                non_null_rows.filter(hot_keys.covers),
                (dep for dep in level_candidates if dep in block_stats),
            )
        for dep in level_candidates:
            partial_stats = (
                stats_by_dep.get(dep, DependencyStats(0, 0, 0))
                for stats_by_dep in (block_stats, remaining_stats)
            )
            if (
                stats := DependencyStats(*map(sum, zip(*partial_stats, strict=True)))
            ).holds(max_error):
                valid_deps[dep] = stats
    return valid_deps


def find_valid_dependencies(
    table: DataFrame, candidates: Sequence[Dependency], max_error: Fraction = MAX_ERROR
) -> dict[Dependency, DependencyStats]:
    """Return exact statistics for each candidate that holds and is not implied by another valid candidate."""
    if not candidates:
        return {}
    lower_bounds = _sum_over_blocks(table, _filter_byte_comparable(table, candidates))
    valid_deps = {}
    remaining_candidates = [
        dep
        for dep in candidates
        if dep not in lower_bounds or lower_bounds[dep].holds(max_error)
    ]
    # Cardinality estimates only choose the partition key. A determinant is never processed after its supersets.
    n_rows, *cardinalities = table.agg(
        count("*"), *map(approx_count_distinct, table.columns)
    ).first()
    cols_by_cardinality = [
        name for _, name in sorted(zip(cardinalities, table.columns, strict=True))
    ]
    n_partitions = max(
        math.ceil(n_rows / _ROWS_PER_TASK),
        table.sparkSession.sparkContext.defaultParallelism,
    )
    for key in cols_by_cardinality:
        key_candidates = (
            dep
            for dep in remaining_candidates
            if max(dep.determinant, key=cols_by_cardinality.index) == key
        )
        if pending_candidates := _prune_implied(key_candidates, valid_deps):
            valid_deps |= _validate_candidates_by_key(
                table, key, pending_candidates, n_partitions, max_error
            )
    return valid_deps


def discover_minimal_dependencies(
    table: DataFrame, max_width: int = 3, max_error: Fraction = MAX_ERROR
) -> DataFrame:
    """Return the minimal approximate functional dependencies with up to ``max_width`` determinant columns.

    Each is evaluated on the rows with no nulls in its columns, including duplicates. Values are compared exactly.
    """
    names = sorted(table.columns)
    determinants = (
        lhs for width in range(1, max_width + 1) for lhs in combinations(names, width)
    )
    candidates = [
        Dependency(lhs, rhs) for lhs in determinants for rhs in names if rhs not in lhs
    ]
    valid_deps = find_valid_dependencies(table, candidates, max_error)
    rows = [
        (
            ",".join(dep.determinant),
            dep.dependent,
            *stats,
            stats.n_violations / stats.n_rows,
        )
        for dep, stats in sorted(valid_deps.items())
    ]
    schema = "determinant string, dependent string, n_rows long, n_groups long, n_violations long, error_rate double"
    return literal_frame(table.sparkSession, rows, schema)
