"""Read and write raw CSV exports of the event log, as files, a file stream or a table of lines.

Exports contain one event per line, so large files are read in parallel. An invalid value becomes null
without dropping the row or affecting its other fields. An export is either a single file or a directory
of part files named ``export=<name>``, as written by :func:`write_export_files`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    from_csv,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    substring_index,
    trim,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fairfunnel.functions import ColumnOrName
from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.functions.formats import INTEGER, matches_fully, cast_if_matches
from fairfunnel.policy import MAX_BATCH_BYTES
from fairfunnel.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import materialize

# Strings that exporters write for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

LINES_PER_VOLUME = 1_000_000

# The regex a value must match to be cast to each type.
_TYPE_PATTERNS = {
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC",
    "bigint": INTEGER,
    "decimal(12,2)": r"-?[0-9]+(?:\.[0-9]+)?",
}
_HEADER = ",".join(EVENT_COLUMNS) + "\n"
_RAW_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_SAFE_NAME_PATTERN = r"[A-Za-z0-9_.-]+"


def _cast_fields() -> list[Column]:
    def cast_field(name: str, data_type: str) -> Column:
        if data_type in _TYPE_PATTERNS:
            return cast_if_matches(name, _TYPE_PATTERNS[data_type], data_type)
        return when(~col(name).isin(*NULL_MARKERS), col(name))

    return [
        cast_field(field.name, field.dataType.simpleString()).alias(field.name)
        for field in EVENT_SCHEMA
    ]


def _safe_folder_name() -> Column:
    """Sanitize the untrusted ``file_name`` for use in a path, hex-encoding it if it has unsafe characters."""
    hex_name = concat(lit("~"), F.hex("file_name"))
    return when(
        matches_fully("file_name", _SAFE_NAME_PATTERN), col("file_name")
    ).otherwise(hex_name)


def _export_name() -> Column:
    """Return the name of a row's source export. Spark percent-encodes file names, except for plus signs."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return (
        when(
            folder.startswith("export=~"),
            unhex(substring_index(folder, "~", -1)).cast("string"),
        )
        .when(folder.startswith("export="), substring_index(folder, "=", -1))
        .otherwise(url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))))
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((col("line_no") > 1) & (trim("line") != ""))


def _fields(line: ColumnOrName) -> Column:
    return inline(array(from_csv(line, _RAW_SCHEMA, _CSV_OPTIONS)))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``file_name, line_no, line`` rows into typed events, skipping headers and blank lines."""
    parsed_df = _filter_data_lines(lines_df).select(
        "file_name", "line_no", _fields("line")
    )
    return parsed_df.select("file_name", "line_no", *_cast_fields())


def _line_text() -> Column:
    """Strip the trailing CR of a CRLF line ending. Only LF ends a line, so any other CR is kept as data."""
    return when(
        col("value").endswith("\r"), left("value", length("value") - 1)
    ).otherwise(col("value"))


def _parse_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    # With quoting disabled and a delimiter that never occurs, the CSV reader only drops each file's header.
    line_reader = reader.options(
        header=True,
        lineSep="\n",
        sep="\uffff\ufffe",
        quote="",
        recursiveFileLookup=True,
    )
    lines_df = line_reader.csv(folder, "value string").filter(trim(_line_text()) != "")
    return lines_df.select(
        _export_name().alias("file_name"), _fields(_line_text())
    ).select("file_name", *_cast_fields())


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports under ``folder`` as typed events, each with its source ``file_name``."""
    return _parse_files(spark.read, folder)


def stream_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_exports`, but as a stream that processes each new file once."""
    return _parse_files(
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES), folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all exports under ``folder``, numbered from 1 within each file.

    Lines are numbered locally within each input split, then offset by the line counts of the preceding splits.
    """
    split_keys = ["_path", "_split"]
    lines_df = materialize(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
            _export_name().alias("file_name"),
            _line_text().alias("line"),
            col("_metadata.file_path").alias("_path"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    cumulative_line_count = F.sum("_size").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *split_keys, (cumulative_line_count - col("_last_row")).alias("_offset")
        )
    )
    line_no = (col("_row") + col("_offset")).alias("line_no")
    return lines_df.join(offsets_df, split_keys).select("file_name", line_no, "line")


def write_export_files(
    lines_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a table of lines as one CSV file per export, partitioned by the ``partition_by`` columns.

    Exports over a million lines are split into volumes so that no single task writes an entire large export.
    """
    file_keys = [*partition_by, "volume", "export"]
    partition_exprs = {
        "volume": integer_divide("line_no", lit(LINES_PER_VOLUME)),
        "export": _safe_folder_name(),
    }
    is_first_line = (
        row_number().over(Window.partitionBy(*file_keys).orderBy("line_no")) == 1
    )
    text = when(is_first_line, concat(lit(_HEADER), "line")).otherwise(col("line"))
    _filter_data_lines(lines_df).withColumns(partition_exprs).select(
        *file_keys, text.alias("text")
    ).write.partitionBy(*file_keys).text(folder)
    if not (output_dir := Location(lines_df.sparkSession, folder)).names():
        (output_dir / "no_events.csv").write_text(_HEADER)
