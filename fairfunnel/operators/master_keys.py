"""Wrap per-user keys with a master key, so that destroying it makes old copies of a key table unreadable.

A wrapped key is the id of its master key followed by the AES-GCM ciphertext, with the user id as associated data.
Master keys reach the executors through a subquery, never as literals, to keep them out of query plans and event logs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    lower,
    raise_error,
    substr,
    substring,
    try_element_at,
    unhex,
    when,
)

from fairfunnel.operators.encryption import KEY_BYTES
from fairfunnel.plans.frames import literal_frame
from fairfunnel.sources.filesystem import Location

# Spark config key: path to a file (e.g. a mounted secret) with one hex master key per line, current key first.
MASTER_KEY_FILE = "spark.fairfunnel.masterKeyFile"

# Sentinel master key id for keys stored in plaintext.
UNWRAPPED = "none"

_ID_BYTES = 8


def get_master_key_id(master_key: bytes) -> str:
    """Return a fingerprint of the master key that is safe to display."""
    return hashlib.sha256(master_key).digest()[:_ID_BYTES].hex()


def master_id() -> Column:
    """Extract the master key id from a stored ``secret_key``, or ``UNWRAPPED`` if it is in plaintext."""
    prefix = lower(F.hex(substring("secret_key", 1, _ID_BYTES)))
    return when(length("secret_key") > KEY_BYTES, prefix).otherwise(UNWRAPPED)


class MasterKeyring:
    """The available master keys, if any. The first is used for wrapping, and all can be used for unwrapping."""

    def __init__(self, keys: Sequence[bytes] = ()):
        self._by_id = {get_master_key_id(key): key for key in keys}
        self.held = {UNWRAPPED, *self._by_id}
        self.current = next(iter(self._by_id), UNWRAPPED)

    @classmethod
    def of(cls, spark: SparkSession) -> MasterKeyring:
        """Load the keyring from the session's master key file, or return an empty one if no file is configured."""
        if not (path := spark.conf.get(MASTER_KEY_FILE, None)):
            return cls()
        lines = Location(spark, path).read_text().split()
        if not lines or not all(
            re.fullmatch(f"[0-9a-fA-F]{{{2 * KEY_BYTES}}}", line) for line in lines
        ):
            raise ValueError(
                f"{path} must hold one or more master keys of {2 * KEY_BYTES} hex digits, one per line"
            )
        return cls([bytes.fromhex(line) for line in lines])

    def _key(self, spark: SparkSession, key_id: Column) -> Column:
        key_map = literal_frame(
            spark, [(list(self._by_id.items()),)], "keys map<string, binary>"
        ).scalar()
        missing_key_error = raise_error(
            format_string(f"master key %s is not in {MASTER_KEY_FILE}", key_id)
        )
        return coalesce(try_element_at(key_map, key_id), missing_key_error)

    def wrap(self, keys: DataFrame) -> DataFrame:
        """Encrypt each user's plaintext ``secret_key`` with the current master key, if there is one."""
        if self.current == UNWRAPPED:
            return keys
        master_key = self._key(keys.sparkSession, lit(self.current))
        ciphertext = aes_encrypt(
            "secret_key", master_key, lit("GCM"), aad=col("user_id").cast("string")
        )
        return keys.withColumn(
            "secret_key", concat(unhex(lit(self.current)), ciphertext)
        )

    def unwrap(self, df: DataFrame) -> DataFrame:
        """Decrypt each ``secret_key``. Fail on a missing master key, so that key loss is not mistaken for erasure."""
        ciphertext = substr("secret_key", lit(_ID_BYTES + 1))
        master_key = self._key(df.sparkSession, master_id())
        plaintext = aes_decrypt(
            ciphertext, master_key, lit("GCM"), aad=col("user_id").cast("string")
        )
        return df.withColumn(
            "secret_key",
            when(master_id() == UNWRAPPED, col("secret_key")).otherwise(plaintext),
        )
