"""Hash expressions for event keys and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    octet_length,
    sha2,
    unix_micros,
    xxhash64,
)


def _length_prefixed(text_col: str) -> Column:
    return concat(octet_length(text_col).cast("string"), lit(":"), text_col)


def event_hash(
    time_col: str, session_col: str, product_col: str, event_type_col: str
) -> Column:
    """Return the SHA-256 hex digest of an event's four key columns.

    Strings are length-prefixed and nulls are encoded as a sentinel, so distinct keys never share
    an encoding, whatever characters they contain.
    """
    parts = (
        unix_micros(time_col).cast("string"),
        _length_prefixed(session_col),
        col(product_col).cast("string"),
        _length_prefixed(event_type_col),
    )
    return sha2(concat_ws("|", *(coalesce(part, lit("~")) for part in parts)), 256)


def fingerprint(columns: Iterable[str], salt: str = "") -> Column:
    """Return a 64-bit hash of the given columns. Null flags are included because ``xxhash64`` skips nulls."""
    return xxhash64(
        lit(salt), *(part for name in columns for part in (isnull(name), name))
    )
