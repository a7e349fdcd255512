"""Database constraints implemented as queries, since Parquet does not enforce them.

Each constraint finds violations in named tables (``offenders``) and aggregates them (``summary``). Nulls
behave as in SQL: they pass a CHECK, a UNIQUE constraint and a foreign key, but not a primary key.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampType

from fairfunnel.functions.arithmetic import total
from fairfunnel.functions.validation import all_of, all_not_null
from fairfunnel.plans.frames import run_concurrently, union_all

Tables = Mapping[str, DataFrame]
PRIMARY, UNIQUE = "primary", "unique"


class ConstraintError(Exception):
    """Raised when written rows violate a constraint and must not be published."""


def count_violating_rows(violations: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the violating rows for each rule concurrently."""
    if not violations:
        return {}
    spark = next(iter(violations.values())).sparkSession
    return dict(
        zip(
            violations,
            run_concurrently(spark, *(df.count for df in violations.values())),
            strict=True,
        )
    )


def require_zero_violations(counts: Mapping[str, int]) -> None:
    """Raise :class:`ConstraintError` listing the violated rules if any count is nonzero."""
    if failures := [f"{name}: {n}" for name, n in counts.items() if n]:
        raise ConstraintError("; ".join(failures))


def require_no_violating_rows(violations: Mapping[str, DataFrame]) -> None:
    """Count each rule's violating rows and check the counts with :func:`require_zero_violations`."""
    require_zero_violations(count_violating_rows(violations))


@dataclass(frozen=True)
class _ColumnUsage:
    """The ``columns`` that a constraint reads from one table, filtered by the ``where`` condition."""

    table: str
    columns: Sequence[str]
    where: Column
    as_parent: bool = False


@dataclass(frozen=True)
class CheckConstraints:
    """The CHECK and NOT NULL conditions of one table, keyed by name."""

    table: str
    conditions: Mapping[str, Column]

    @property
    def name(self) -> str:
        return f"checks of {self.table} ({', '.join(self.conditions)})"

    def offenders(self, tables: Tables) -> DataFrame:
        """Return rows that fail any check, listing the failed checks in ``broken_constraints``."""
        failed_checks = array(
            *(when(~condition, name) for name, condition in self.conditions.items())
        )
        violations = tables[self.table].filter(~all_of(self.conditions.values()))
        return violations.withColumn("broken_constraints", array_compact(failed_checks))

    def uses(self) -> Iterator[_ColumnUsage]:
        yield _ColumnUsage(self.table, [], ~all_of(self.conditions.values()))

    def offences(self, value: Column, n_rows: Column, n_parents: Column) -> Column:
        return n_rows

    def summary(self, violations: DataFrame) -> DataFrame:
        """Return one row per condition with ``n_violations`` and a ``passed`` flag."""
        count_exprs = (
            count_if(~condition).alias(name)
            for name, condition in self.conditions.items()
        )
        counts = violations.agg(*count_exprs).unpivot(
            [], None, "constraint_name", "n_violations"
        )
        return counts.withColumns(
            {"table_name": lit(self.table), "passed": col("n_violations") == 0}
        )


@dataclass(frozen=True)
class UniqueKey:
    """A primary key or a UNIQUE constraint."""

    table: str
    columns: Sequence[str]
    kind: str = PRIMARY

    @property
    def name(self) -> str:
        return f"{self.kind} key of {self.table} ({', '.join(self.columns)})"

    def irregular(self, tables: Tables) -> DataFrame:
        """Return each key that is duplicated or contains a null, with its ``n_rows``."""
        counts = (
            tables[self.table].groupBy(*self.columns).agg(count("*").alias("n_rows"))
        )
        return counts.filter((col("n_rows") > 1) | ~all_not_null(*self.columns))

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the keys from :meth:`irregular` that violate this constraint. UNIQUE allows nulls."""
        duplicate_or_null_keys = self.irregular(tables)
        return (
            duplicate_or_null_keys
            if self.kind == PRIMARY
            else duplicate_or_null_keys.filter(all_not_null(*self.columns))
        )

    def uses(self) -> Iterator[_ColumnUsage]:
        yield _ColumnUsage(
            self.table,
            self.columns,
            lit(True) if self.kind == PRIMARY else all_not_null(*self.columns),
        )

    def offences(self, value: Column, n_rows: Column, n_parents: Column) -> Column:
        return (n_rows > 1) | isnull(value)

    def summary(self, duplicate_or_null_keys: DataFrame) -> DataFrame:
        """Return one row with null and duplicate key counts and a ``passed`` flag."""
        has_no_nulls = all_not_null(*self.columns)
        counts = duplicate_or_null_keys.agg(
            lit(self.table).alias("table_name"),
            lit(self.kind).alias("kind"),
            total("n_rows", ~has_no_nulls).alias("n_null_keys"),
            count_if(has_no_nulls).alias("n_repeated_keys"),
            total(col("n_rows") - 1, has_no_nulls).alias("n_surplus_rows"),
        )
        passes_null_check = (col("kind") == UNIQUE) | (col("n_null_keys") == 0)
        return counts.withColumn(
            "passed", (col("n_repeated_keys") == 0) & passes_null_check
        )


@dataclass(frozen=True)
class ForeignKey:
    """A child column whose values must exist in a parent column, by default of the same name."""

    table: str
    column: str
    parent: str
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"foreign key of {self.table} ({self.column})"

    def checked(self, tables: Tables) -> DataFrame:
        """Return the child rows with a non-null foreign key."""
        return tables[self.table].filter(isnotnull(self.column))

    def offenders(self, tables: Tables) -> DataFrame:
        """Return each key missing from the parent table, with its orphan row count as ``n_rows``.

        Both sides are reduced to one row per key first, so a hot key cannot skew the join.
        """
        child_counts = (
            self.checked(tables).groupBy(self.column).agg(count("*").alias("n_rows"))
        )
        parent_key_col = col(self.parent_column or self.column).alias(self.column)
        parent_keys = (
            tables[self.parent]
            .select(parent_key_col)
            .distinct()
            .withColumn("_found", lit(True))
        )
        return (
            child_counts.join(parent_keys, self.column, "left")
            .filter(isnull("_found"))
            .drop("_found")
        )

    def uses(self) -> Iterator[_ColumnUsage]:
        yield _ColumnUsage(self.table, [self.column], isnotnull(self.column))
        yield _ColumnUsage(
            self.parent, [self.parent_column or self.column], lit(True), as_parent=True
        )

    def offences(self, value: Column, n_rows: Column, n_parents: Column) -> Column:
        return n_parents == 0

    def summary(self, violations: DataFrame) -> DataFrame:
        """Return one row with orphan row and missing key counts and a ``passed`` flag."""
        return violations.agg(
            total("n_rows").alias("n_orphan_rows"),
            count("*").alias("n_missing_keys"),
            (count("*") == 0).alias("passed"),
        )


def count_violations(
    constraints: Sequence[CheckConstraints | UniqueKey | ForeignKey], tables: Tables
) -> dict[str, int]:
    """Count each constraint's violations using one scan per table and one shared shuffle.

    Each row is exploded into the keys that the constraints use. Rows are counted per key, and each constraint's
    ``offences`` method converts those counts to violations. Wide keys are hashed before the shuffle. Distinct hashes
    prove uniqueness; a unique key with apparent violations is rechecked on its raw values to rule out collisions.
    """
    if not constraints:
        return {}
    entries_by_table = defaultdict(list)
    for index, constraint in enumerate(constraints):
        for usage in constraint.uses():
            numeric_key, string_key = _encode_compact_key(constraint, usage, tables)
            key_cols = numeric_key.cast("long").alias("code"), string_key.cast(
                "string"
            ).alias("text")
            entry = struct(
                lit(index).alias("number"),
                *key_cols,
                lit(usage.as_parent).alias("parent"),
            )
            entries_by_table[usage.table].append(when(usage.where, entry))
    exploded = union_all(
        tables[table].select(inline(array(*entries)))
        for table, entries in entries_by_table.items()
    )
    grouped = exploded.dropna(subset="number").groupBy("number", "code", "text")
    key_counts = grouped.agg(
        count("*").alias("n_rows"), count_if("parent").alias("n_parents")
    )
    input_cols = col("code"), col("n_rows"), col("n_parents")
    violation_exprs = (
        when(col("number") == index, constraint.offences(*input_cols).cast("bigint"))
        for index, constraint in enumerate(constraints)
    )
    counts_by_index = dict(
        key_counts.groupBy("number").agg(F.sum(coalesce(*violation_exprs))).collect()
    )
    counts = {
        constraint.name: counts_by_index.get(index, 0)
        for index, constraint in enumerate(constraints)
    }
    keys_to_recheck = (
        key for key in constraints if isinstance(key, UniqueKey) and counts[key.name]
    )
    return counts | count_violating_rows(
        {key.name: key.offenders(tables) for key in keys_to_recheck}
    )


def _encode_compact_key(
    constraint: CheckConstraints | UniqueKey | ForeignKey,
    usage: _ColumnUsage,
    tables: Tables,
) -> tuple[Column, Column]:
    """Encode a key as a (numeric, string) pair with at most one side set. Both are null if the key contains a null."""
    data_types = (
        tables[side.table].schema[name].dataType
        for side in constraint.uses()
        for name in side.columns
    )
    if len(usage.columns) == 1 and all(
        isinstance(data_type, IntegralType) for data_type in data_types
    ):
        return col(usage.columns[0]), lit(None)
    if isinstance(constraint, UniqueKey):
        return when(all_not_null(*usage.columns), xxhash64(*usage.columns)), lit(None)
    return lit(None), (
        _cast_to_string(tables[usage.table], usage.columns[0])
        if usage.columns
        else lit(None)
    )


def _cast_to_string(df: DataFrame, column: str) -> Column:
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    return (unix_micros(column) if is_timestamp else col(column)).cast("string")
