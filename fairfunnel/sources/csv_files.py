"""The interchange format between jobs: CSV with a header, UTC timestamps and nulls as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    max_by,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from fairfunnel.plans.skew import skew_join

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# Session config: "true" if values in input files may contain line breaks, "false" otherwise.
MULTI_LINE = "spark.fairfunnel.csvMultiLine"

# Values may contain line breaks, which makes a file unsplittable, so files are kept small instead.
_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new CSV directory and read it back with the same schema.

    Timestamps lose fractional seconds and empty strings become null. All other values round-trip unchanged.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, lineSep="\n")
    return read_written_csv(df.sparkSession, [path], df.schema)


def read_written_csv(
    spark: SparkSession, paths: list[str], schema: StructType | None
) -> DataFrame:
    """Read files written by :func:`write_csv`. Without a schema, all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        paths, schema=schema, lineSep="\n"
    )


def _is_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether values may contain line breaks, which prevents reading a file in parallel splits.

    The session config takes precedence. If it is unset, scan in parallel for lines with unbalanced quotes.
    """
    if configured := spark.conf.get(MULTI_LINE, None):
        return configured.lower() == "true"
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(n_quotes % 2 == 1)
        .count()
        > 0
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    """Cast a string to the field's type. Timestamps without a zone are UTC, regardless of the session time zone."""
    if isinstance(field.dataType, TimestampType):
        raw_value = regexp_replace(raw_value, r"^([0-9-]+[ T][0-9:.]+)$", "$1Z")
    return raw_value.try_cast(field.dataType).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a common header and cast them to ``schema``, matching columns by name.

    Invalid values and missing columns become null. A file with a different header raises an
    error rather than being misread.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=_is_multiline(spark, path), enforceSchema=False
    ).csv(path)
    source_columns = {name: col(name) for name in raw_df.columns}
    return raw_df.select(
        *(
            _cast_field(source_columns.get(field.name, lit(None)), field)
            for field in schema
        )
    )


def read_mixed_csv(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read CSV files that each contain a subset of the schema's columns, in any order.

    Spark applies one header to a whole directory, so each file's header is detected and joined to its rows.
    The header is the row that names the numeric ``key`` column and no columns outside the schema.
    """
    raw_columns = [f"field_{index}" for index in range(len(schema))]
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=_is_multiline(spark, path), recursiveFileLookup=True
    )
    raw_df = reader.csv(
        path, ", ".join(f"{name} string" for name in raw_columns), header=False
    ).select(
        col("_metadata.file_path").alias("file"), array(*raw_columns).alias("fields")
    )
    unknown_columns = array_except(array_compact("fields"), lit(schema.names))
    is_header = when(
        array_contains("fields", key), size(unknown_columns) == 0
    ).otherwise(False)
    headers_df = (
        raw_df.filter(is_header)
        .groupBy("file")
        .agg(max_by("fields", size(array_compact("fields"))).alias("header"))
    )
    typed_columns = (
        _cast_field(
            get("fields", (array_position("header", field.name) - 1).cast("int")), field
        )
        for field in schema
    )
    header_error = raise_error(concat(lit("no usable header in "), "file"))
    joined_df = skew_join(raw_df, headers_df, ["file"])
    return joined_df.filter(col("fields") != coalesce("header", header_error)).select(
        *typed_columns
    )
