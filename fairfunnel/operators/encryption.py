"""Encrypt PII columns with per-user keys, so that deleting a key erases the user's data (crypto-shredding).

Values are encrypted with AES-256-GCM and a random nonce, so equal plaintexts produce different ciphertexts. The user
id and column name are additional authenticated data (AAD), so moving a ciphertext to another user or column is detected.
"""

import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aes_decrypt, aes_encrypt, concat_ws, isnotnull, lit

from fairfunnel.plans.skew import skew_join

PII_COLUMNS = ("email", "full_name", "phone")
KEY_BYTES = 32


def with_new_keys(user_ids: DataFrame) -> DataFrame:
    """Add a ``secret_key`` from the OS's secure random source. Materialize the result before using it.

    Spark's own random functions are seeded, so one of their values would make the others predictable.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secret_keys = [secrets.token_bytes(KEY_BYTES) for _ in range(len(batch))]
            yield batch.append_column("secret_key", pa.array(secret_keys, pa.binary()))

    return user_ids.select("user_id").mapInArrow(
        generate_keys, "user_id long, secret_key binary"
    )


def _build_associated_data(column: str) -> Column:
    return concat_ws(":", "user_id", lit(column))


def seal(
    df: DataFrame, keys: DataFrame, columns: Iterable[str] = PII_COLUMNS
) -> DataFrame:
    """Encrypt string columns. Nulls stay null, and the values of a user without a key become null."""
    encrypted = {
        name: aes_encrypt(
            name, "secret_key", lit("GCM"), aad=_build_associated_data(name)
        )
        for name in columns
    }
    return skew_join(df, keys, ["user_id"]).withColumns(encrypted).select(*df.columns)


def unseal(
    df: DataFrame, keys: DataFrame, columns: Iterable[str] = PII_COLUMNS
) -> DataFrame:
    """Decrypt the output of :func:`seal` and add ``readable``. A missing key yields nulls; a wrong key raises."""
    decrypted = {
        name: aes_decrypt(
            name, "secret_key", lit("GCM"), aad=_build_associated_data(name)
        )
        for name in columns
    }
    plaintext = skew_join(df, keys, ["user_id"]).withColumns(
        {name: value.cast("string") for name, value in decrypted.items()}
    )
    return plaintext.select(*df.columns, isnotnull("secret_key").alias("readable"))
