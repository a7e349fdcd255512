"""Profile tables: size, completeness, cardinality, range and frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructField

from fairfunnel.functions.arithmetic import rounded_ratio
from fairfunnel.functions.clock import week_start
from fairfunnel.plans.frames import literal_frame, union_all
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import task_group

# 2^14 registers give a standard error of 0.8% in 16 kB per sketch.
_SKETCH_PRECISION = 14

_FLOATING_TYPES = FloatType | DoubleType
_COLUMN_METADATA_SCHEMA = (
    "column_no int, table_name string, column_name string, dtype string"
)


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row with the counts of events, distinct users and distinct products."""
    return events.agg(
        count("*").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("product_id").alias("n_products"),
    )


def _count_values_by_type(
    columns: Sequence[tuple[DataFrame, StructField]], slots: Mapping[DataType, str]
) -> DataFrame:
    """Count the values of all columns in one shuffle. Each value goes in its type's slot column; the rest are null."""

    def project_to_slots(
        column_no: int, table: DataFrame, field: StructField
    ) -> DataFrame:
        value = (
            f"nanvl(`{field.name}`, NULL)"
            if isinstance(field.dataType, _FLOATING_TYPES)
            else f"`{field.name}`"
        )
        slot_exprs = (
            f"{value if dtype == field.dataType else 'NULL'} AS {slot}"
            for dtype, slot in slots.items()
        )
        return table.selectExpr(f"{column_no} AS column_no", *slot_exprs)

    values = union_all(
        project_to_slots(column_no, *column) for column_no, column in enumerate(columns)
    )
    return values.groupBy(*values.columns).count()


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its null count, exact distinct count and, if numeric, range and mean.

    Each column is scanned once, separately, and all metrics are derived from its value counts.
    NaN counts as null.
    """
    fields = [(name, field) for name, table in tables.items() for field in table.schema]
    slots = {field.dataType: f"slot_{i}" for i, (_, field) in enumerate(fields)}
    float_slots = [
        slot for dtype, slot in slots.items() if isinstance(dtype, _FLOATING_TYPES)
    ]
    exact_slots = [
        s
        for dtype, s in slots.items()
        if isinstance(dtype, NumericType) and s not in float_slots
    ]
    is_null = " AND ".join(f"{slot} IS NULL" for slot in slots.values())

    def coalesce_slots(template: str, slot_names: Sequence[str]) -> str:
        return (
            f"coalesce({', '.join(map(template.format, slot_names or ['int(NULL)']))})"
        )

    agg_exprs = (
        "sum(count) AS n_rows",
        f"sum(count) FILTER (WHERE {is_null}) AS n_null",
        f"count_if(NOT ({is_null})) AS n_unique",
        f"{coalesce_slots('double(min({}))', exact_slots + float_slots)} AS min_value",
        f"{coalesce_slots('double(max({}))', exact_slots + float_slots)} AS max_value",
        f"{coalesce_slots('sum({} * count::decimal(15,0))::decimal(38,4)', exact_slots)} AS exact_sum",
        f"{coalesce_slots('sum(double({}) * count)', float_slots)} AS floating_sum",
    )
    counts = _count_values_by_type(
        [(tables[name], field) for name, field in fields], slots
    )
    metadata_rows = (
        (i, name, field.name, field.dataType.simpleString())
        for i, (name, field) in enumerate(fields)
    )
    metadata = literal_frame(
        counts.sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    metrics = counts.groupBy("column_no").agg(*map(expr, agg_exprs))
    totals = metadata.join(broadcast(metrics), "column_no", "left").fillna(
        0, ["n_rows", "n_null", "n_unique"]
    )
    n_values = col("n_rows") - col("n_null")
    floating_mean = bround(try_divide("floating_sum", n_values), 2)
    return totals.select(
        "table_name",
        "column_name",
        "dtype",
        "n_rows",
        "n_null",
        coalesce(rounded_ratio(col("n_null") * 100, "n_rows", 2), lit(0.0)).alias(
            "pct_null"
        ),
        "n_unique",
        "min_value",
        "max_value",
        coalesce(rounded_ratio("exact_sum", n_values, 2), floating_mean).alias(
            "mean_value"
        ),
    )


def estimate_cardinality(
    table: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """Estimate each column's distinct count per week of ``time_col``, and overall as the period ``all``.

    Only fixed-size HyperLogLog sketches are shuffled, and the weekly sketches are merged for the overall estimate.
    Values are hashed first, since sketches support few input types and ignore empty strings.
    """
    agg_exprs = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("n_null"),
            hll_sketch_agg(
                when(isnotnull(name), xxhash64(name)), _SKETCH_PRECISION
            ).alias("sketch"),
        )
        for name in columns
    ]
    weekly = (
        table.groupBy(week_start(time_col).alias("week"), task_group())
        .agg(count("*").alias("n_rows"), array(*agg_exprs).alias("measures"))
        .select("week", "n_rows", inline("measures"))
    )
    return (
        weekly.withColumn(
            "period", explode(array(col("week").cast("string"), lit("all")))
        )
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_null").alias("n_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_unique"),
        )
    )


def count_column_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of same-typed columns; ``position`` 1 is a column's most frequent value."""
    counts = (
        table.unpivot([], list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_events"))
    )
    return with_position(
        counts, [desc("n_events"), "value"], within=["column_name"]
    ).drop("n_positions")
