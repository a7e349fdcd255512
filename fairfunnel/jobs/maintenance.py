"""Maintenance jobs for published outputs. Here ``data_dir`` is the output directory of other jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.plans.frames import literal_frame
from fairfunnel.policy import AS_OF
from fairfunnel.sources.store import Outputs
from fairfunnel.warehouse import model
from fairfunnel.warehouse.key_vault import (
    KeyVault,
    decrypt_pii_columns,
    build_master_key_report,
    list_vaults,
)


def warehouse_integrity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate the warehouse's tables against the data model's key, foreign key and check constraints.

    Each load validates its own rows; this job detects inconsistencies between separately loaded tables,
    such as recommendations that were loaded before the warehouse was migrated from different input.
    """
    store = Outputs(spark, data_dir)
    violation_counts = model.count_constraint_violations(
        {
            table: decrypt_pii_columns(store, store.read(table))
            for table in store.tables()
        },
        as_of,
    )
    rows = [
        (name, n_violations, n_violations == 0)
        for name, n_violations in violation_counts.items()
    ]
    return literal_frame(
        spark, rows, "constraint_name string, n_offenders bigint, passed boolean"
    )


def master_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each master key in a key directory still decrypts, and the ``action`` needed to complete erasure.

    - ``replace``: the current key decrypts old copies of revoked keys, so add a new master key ahead of it.
    - ``rotate``: a previous key is still in use, so run ``rotate_master_key``.
    - ``destroy``: this directory no longer needs the key.
    - ``restore``: the key is required but unavailable.
    - ``delete_old_copies``: revoked keys were previously stored in plaintext.
    """
    return build_master_key_report(spark, data_dir)


def rotate_master_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrap all keys in a key directory with the current master key so previous master keys can be destroyed.

    Destroying them makes every earlier backup of the directory unreadable, including all keys revoked so far.
    No data is rewritten, and an interrupted run is safe to retry. Returns the updated ``master_key_status``.
    """
    for vault in list_vaults(spark, data_dir):
        KeyVault(spark, str(vault.root)).rewrap()
    return build_master_key_report(spark, data_dir)
