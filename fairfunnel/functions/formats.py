"""Validate and normalise string formats in the raw inputs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    call_function,
    concat,
    from_json,
    get,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract,
    sequence,
    split,
    transform,
    when,
)

from fairfunnel.functions import ColumnOrName, as_column
from fairfunnel.policy import GEOGRAPHIC_FEATURES, GEOGRAPHIC_PREFIX, UNMAPPED

# Regex patterns for the formats that the warehouse accepts.
UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ZIP5 = r"[0-9]{5}"
CATEGORY_PATH = r"[a-z0-9_]+(?:\.[a-z0-9_]+){1,4}"
INTEGER = r"-?[0-9]+"
PLAIN_NUMBER = r"-?[0-9]{1,15}(?:\.[0-9]+)?"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return when(matches_fully(text, pattern), as_column(text).try_cast(data_type))


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string containing exactly one valid JSON value, returning null otherwise.

    Spark partially parses truncated documents and ignores trailing text. To reject both, the input is first parsed
    in an array with its own digest as an unforgeable sentinel, which is at index 1 only after one complete value.
    """
    digest = md5(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return from_json(
        when(get(items, 1) == digest, as_column(text)), data_type, _STRICT_JSON
    )


def normalize_zip5(text: ColumnOrName) -> Column:
    """Normalise a ZIP code to five digits, restoring leading zeros and stripping spaces and any ZIP+4 suffix."""
    digits = regexp_extract(text, r"\A *([0-9]{3,5})(?:-[0-9]{4})? *\z", 1)
    return when(digits != "", lpad(digits, 5, "0"))


def session_key(session_id: ColumnOrName) -> Column:
    """Lowercase a session id for comparison, returning null if it is empty."""
    return when(as_column(session_id) != "", lower(session_id))


def category_or_unmapped(code: ColumnOrName) -> Column:
    """Return the category code if it is well-formed, otherwise ``UNMAPPED``."""
    return when(matches_fully(code, CATEGORY_PATH), as_column(code)).otherwise(UNMAPPED)


def category_level(path: ColumnOrName) -> Column:
    """Return the number of segments in a category path."""
    return array_size(split(path, r"\."))


def category_ancestor_paths(path: ColumnOrName) -> Column:
    """Return a path and all its ancestors, root first: ``a.b`` gives ``[a, a.b]``."""
    return transform(
        sequence(lit(1), category_level(path)),
        lambda level: call_function(
            "substring_index", as_column(path), lit("."), level
        ),
    )


def is_banned_feature(name: ColumnOrName) -> Column:
    """Check whether a feature name exactly matches a banned geographic feature."""
    return as_column(name).isin(*GEOGRAPHIC_FEATURES)


def is_geographic_feature(name: ColumnOrName) -> Column:
    """Check whether a feature name is banned or has the prefix of ZIP-derived features, ignoring case."""
    return is_banned_feature(lower(name)) | lower(name).startswith(GEOGRAPHIC_PREFIX)
