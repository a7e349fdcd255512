"""Tests that erasure persists across later loads and that crypto-shredding needs no file rewrites.

All names, addresses and phone numbers here are fictitious.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fairfunnel.jobs import governance, maintenance, warehouse
from fairfunnel.sources.store import SUPERSEDED, Store
from fairfunnel.warehouse.erasures import IncompleteErasureError
from fairfunnel.warehouse.key_vault import KeyVault, decrypt_pii_columns
from fairfunnel.warehouse.profile_copies import PROFILE_COPIES
from tests.faults import simulate_new_run
from tests.tables import (
    timestamp_at,
    count_row_values,
    make_account_change,
    column,
    make_event,
    list_parquet_files,
    create_input_df,
    location,
    model,
    find_tables_with_user,
    collect_sorted_tuples,
    write_table,
)

ADA = {"email": "ada@example.org", "full_name": "Ada Nonesuch", "phone": "555-0100"}
BOB = {"email": " Bob@Ünreal ", "full_name": "", "phone": None}
PROFILES = [
    make_account_change(1, 1, timestamp_at(), **ADA),
    make_account_change(2, 2, timestamp_at(), **BOB),
    make_account_change(3, 2, timestamp_at(days=30), **ADA),
]
ERASURE_REQUEST = make_account_change(
    9, 1, timestamp_at(days=1), change_type="erase_request"
)
ERASURE_LOG_TABLES = {"served_requests", "erased_recommendations"}


def find_plaintext_pii(directory):
    """Return the ``ADA`` values stored as plaintext in any Parquet file under ``directory``."""
    content = "".join(
        str(pq.ParquetFile(file).read().to_pydict())
        for file in list_parquet_files(directory)
    )
    return [value for value in ADA.values() if value in content]


def test_key_withdrawal_erases_user_from_both_copies_without_rewriting_files(
    spark, make_shop, out, tmp_path
):
    keys_dir = str(tmp_path / "keys")
    copies_df = governance.erase_by_key_withdrawal(
        spark, make_shop(account_changes=PROFILES), out, keys_dir=keys_dir
    )
    assert count_row_values(copies_df, "email", "full_name", "phone") == {
        tuple(ADA.values()): 3,
        tuple(BOB.values()): 1,
    }
    original_contents = {file: file.read_bytes() for file in list_parquet_files(out)}
    assert (
        not find_plaintext_pii(tmp_path)
        and len(count_row_values(Store(spark, out).read(PROFILE_COPIES), "email")) == 4
    )

    shop = make_shop(account_changes=[*PROFILES, ERASURE_REQUEST])
    assert collect_sorted_tuples(
        governance.erase_by_key_withdrawal(spark, shop, out, keys_dir=keys_dir)
    ) == [
        (1, 1, False, None, None, None),
        (1, 2, True, *BOB.values()),
        (2, 1, False, None, None, None),
        (2, 2, True, *ADA.values()),
    ]
    assert original_contents == {
        file: file.read_bytes() for file in list_parquet_files(out)
    }
    assert find_tables_with_user(keys_dir, 1) == {"withdrawn_users"}

    later_run_kwargs = {"as_of": timestamp_at(days=60), "keys_dir": keys_dir}
    copies_df = governance.erase_by_key_withdrawal(
        spark, make_shop(account_changes=PROFILES), out, **later_run_kwargs
    )
    assert collect_sorted_tuples(
        copies_df.filter("copy_no = 3"), "user_id", "readable"
    ) == [(1, False), (2, True)]


def test_keys_are_unique_and_decryption_fails_for_wrong_key_or_column(spark):
    profiles_df = create_input_df(
        spark,
        "account_changes",
        [make_account_change(user, user, timestamp_at(), **ADA) for user in range(20)],
    )
    vault = KeyVault(spark)
    other_vault = KeyVault(spark)
    encrypted_df = vault.seal(profiles_df)
    _ = other_vault.seal(profiles_df)
    assert (
        len(
            {*column(vault.keys, "secret_key"), *column(other_vault.keys, "secret_key")}
        )
        == 40
    )
    for mismatched_df in (
        other_vault.unseal(encrypted_df),
        vault.unseal(encrypted_df.withColumn("email", col("phone"))),
    ):
        with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
            mismatched_df.collect()


def test_withdrawing_key_from_previous_run_raises_incomplete_erasure(spark, tmp_path):
    profiles_df = create_input_df(spark, "account_changes", PROFILES)
    KeyVault(spark, str(tmp_path)).seal(profiles_df)
    simulate_new_run()
    with pytest.raises(IncompleteErasureError, match="user_keys"):
        KeyVault(spark, str(tmp_path)).withdraw(profiles_df.filter("user_id = 1"))
    assert column(KeyVault(spark, str(tmp_path)).keys, "user_id") == [2]


def test_keys_dir_is_required_and_must_be_outside_output_dir(spark, empty_shop, out):
    for keys_dir in (None, f"{out}/keys"):
        with pytest.raises(ValueError, match="keys"):
            governance.erase_by_key_withdrawal(
                spark, empty_shop, out, keys_dir=keys_dir
            )


def test_encrypted_warehouse_has_no_plaintext_pii_and_erasure_covers_superseded_files(
    spark, make_shop, out, tmp_path
):
    vault_dir = str(tmp_path / "keys")
    shop = make_shop(account_changes=PROFILES[:2], ecommerce_events=[make_event()])
    warehouse.warehouse_migration(spark, shop, out, keys_dir=vault_dir)
    access_request = make_account_change(
        8, 1, timestamp_at(), change_type="access_request"
    )
    shop = make_shop(
        account_changes=[*PROFILES, access_request, ERASURE_REQUEST],
        ecommerce_events=[make_event()],
    )
    warehouse.warehouse_incremental_load(spark, shop, out, cutoffs=[])
    store = Store(spark, out)
    assert (
        column(decrypt_pii_columns(store, store.read("user_pii")), "full_name")
        == [ADA["full_name"]] * 2
    )

    simulate_new_run(out)
    with pytest.raises(IncompleteErasureError):
        governance.warehouse_privacy_requests(spark, shop, out)
    superseded_df = decrypt_pii_columns(
        store, Store(spark, out).read_leftovers("account_log").filter("change_id = 1")
    )
    assert collect_sorted_tuples(superseded_df, *ADA) == [
        (None, None, None)
    ] and list_parquet_files(Path(out, SUPERSEDED))
    assert not find_plaintext_pii(tmp_path) and all(
        column(maintenance.warehouse_integrity(spark, out), "passed")
    )
    assert any(
        ADA["phone"] in record
        for record in column(governance.subject_records(spark, out, 1), "record")
    )
