"""Destroying a master key crypto-shreds withdrawn users in all old key vault copies without affecting other users.

All master keys and personal data in these tests are synthetic.
"""

import shutil

import pytest
from pyspark.sql.functions import col, expr

from fairfunnel.cli import GATE_FAILED_EXIT_CODE, main
from fairfunnel.jobs.maintenance import master_key_status, rotate_master_key
from fairfunnel.operators.master_keys import (
    MASTER_KEY_FILE,
    UNWRAPPED,
    MasterKeyring,
    get_master_key_id,
)
from fairfunnel.plans.frames import literal_frame
from fairfunnel.warehouse.erasures import IncompleteErasureError
from fairfunnel.warehouse.key_vault import (
    EXPORT_KEYS,
    KeyVault,
    MasterKeysNotRetiredError,
)
from tests.faults import crash_at_commit, simulate_new_run
from tests.tables import column, list_parquet_files, collect_sorted_tuples

OLD = bytes(range(32))
NEW = bytes(range(100, 132))
PROFILES = [
    (1, "ada@example.org", "Ada Nonesuch", "555-0100"),
    (2, " Bob@Ünreal ", "", None),
]
PROFILES_WITH_ADA_ERASED = [(1, None, None, None, False), (*PROFILES[1], True)]


@pytest.fixture
def hold(spark, tmp_path):
    """Yield a function that configures the Spark session with only the given master keys."""

    def set_master_keys(*keys):
        (tmp_path / "secret").write_text("\n".join(key.hex() for key in keys))
        spark.conf.set(MASTER_KEY_FILE, str(tmp_path / "secret"))

    yield set_master_keys
    spark.conf.unset(MASTER_KEY_FILE)


@pytest.fixture
def profiles(spark):
    return literal_frame(
        spark, PROFILES, "user_id long, email string, full_name string, phone string"
    )


def collect_status_by_master_key(status_df):
    return {
        row.master_id: (row.n_keys, row.n_withdrawn_copies, row.action)
        for row in status_df.collect()
    }


def test_key_rotation_completes_erasure_without_deleting_files(
    spark, hold, profiles, out, tmp_path
):
    hold(OLD)
    encrypted, exported = (
        KeyVault(spark, vault_dir).seal(profiles)
        for vault_dir in (out, f"{out}/{EXPORT_KEYS}")
    )
    encrypted, exported = (
        literal_frame(spark, df.collect(), df.schema) for df in (encrypted, exported)
    )
    original_contents = {file.read_bytes() for file in list_parquet_files(out)}
    backup = shutil.copytree(out, tmp_path / "backup")
    assert not any(
        key in content
        for key in (OLD, *column(KeyVault(spark, out).keys, "secret_key"))
        for content in original_contents
    )

    simulate_new_run()
    with pytest.raises(MasterKeysNotRetiredError, match=get_master_key_id(OLD)):
        KeyVault(spark, out).withdraw(profiles.filter("user_id = 1"))
    assert collect_status_by_master_key(master_key_status(spark, out)) == {
        get_master_key_id(OLD): (3, 1, "replace")
    }

    hold(NEW, OLD)
    with crash_at_commit(1):
        rotate_master_key(spark, out)
    assert collect_status_by_master_key(master_key_status(spark, out)) == {
        get_master_key_id(OLD): (2, 1, "rotate"),
        get_master_key_id(NEW): (1, 0, "none"),
    }
    assert collect_status_by_master_key(rotate_master_key(spark, out)) == {
        get_master_key_id(OLD): (0, 1, "destroy"),
        get_master_key_id(NEW): (3, 0, "none"),
    }
    assert main(["master_key_status", "--data", out], spark) == GATE_FAILED_EXIT_CODE

    hold(NEW)
    assert column(
        KeyVault(spark, out).withdraw(profiles.filter("user_id = 1")), "user_id"
    ) == [2]
    assert main(["master_key_status", "--data", out], spark) == 0
    assert (
        collect_sorted_tuples(KeyVault(spark, out).unseal(encrypted))
        == PROFILES_WITH_ADA_ERASED
    )
    assert (
        collect_sorted_tuples(
            KeyVault(spark, f"{out}/{EXPORT_KEYS}").unseal(exported).drop("readable")
        )
        == PROFILES
    )
    assert original_contents <= {file.read_bytes() for file in list_parquet_files(out)}
    assert collect_status_by_master_key(master_key_status(spark, str(backup)))[
        get_master_key_id(OLD)
    ] == (4, 0, "restore")


def test_old_plaintext_keys_require_deletion_after_rewrap(spark, hold, profiles, out):
    KeyVault(spark, out).seal(profiles)
    keys = collect_sorted_tuples(KeyVault(spark, out).keys)
    simulate_new_run()
    hold(NEW)
    KeyVault(spark, out).rewrap()
    files = list_parquet_files(out)
    KeyVault(spark, out).rewrap()
    assert (
        collect_sorted_tuples(KeyVault(spark, out).keys) == keys
        and list_parquet_files(out) == files
    )
    with pytest.raises(IncompleteErasureError):
        KeyVault(spark, out).withdraw(profiles.filter("user_id = 1"))
    assert collect_status_by_master_key(master_key_status(spark, out))[UNWRAPPED] == (
        0,
        1,
        "delete_old_copies",
    )

    spark.conf.unset(MASTER_KEY_FILE)
    for operation in (KeyVault.seal, KeyVault.unseal, KeyVault.withdraw):
        with pytest.raises(PermissionError, match=get_master_key_id(NEW)):
            operation(KeyVault(spark, out), profiles)


def test_unwrap_requires_matching_user_and_master_key(spark):
    keys = spark.range(3).select(
        col("id").alias("user_id"), expr("unhex(sha2(string(id), 256)) AS secret_key")
    )
    wrapped = MasterKeyring([OLD]).wrap(keys)
    unwrapped = MasterKeyring([NEW, OLD]).unwrap(wrapped)
    assert sorted(unwrapped.collect()) == sorted(keys.collect())
    assert OLD.hex() not in unwrapped._jdf.queryExecution().toString().lower()
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        MasterKeyring([OLD]).unwrap(
            wrapped.withColumn("user_id", col("user_id") + 1)
        ).collect()
    with pytest.raises(
        Exception, match=f"master key {get_master_key_id(OLD)} is not in"
    ):
        MasterKeyring([NEW]).unwrap(wrapped).collect()


@pytest.mark.parametrize("keys", [(), (OLD[:16],)])
def test_rejects_empty_or_malformed_key_file(spark, hold, keys):
    hold(*keys)
    with pytest.raises(ValueError, match="64 hex digits"):
        MasterKeyring.of(spark)


def test_rotation_raises_on_missing_vault_instead_of_advising_key_destruction(
    spark, hold, out
):
    hold(NEW, OLD)
    with pytest.raises(FileNotFoundError):
        rotate_master_key(spark, out)
