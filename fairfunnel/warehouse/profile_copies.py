"""Point-in-time snapshots of all user profiles, encrypted so that erasure never requires rewriting them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from fairfunnel.operators.constraints import require_no_violating_rows
from fairfunnel.operators.dimensions import get_current_profiles
from fairfunnel.operators.encryption import PII_COLUMNS
from fairfunnel.operators.governance import get_erasure_requests
from fairfunnel.sources.store import APPEND, Store
from fairfunnel.warehouse.key_vault import KeyVault

PROFILE_COPIES = "profile_copies"


def store_profile_copies(
    store: Store, vault: KeyVault, feeds: Mapping[str, DataFrame]
) -> None:
    """Append a profile snapshot with the next ``copy_no`` for each labelled account feed version not yet stored."""
    for label, account_changes in feeds.items():
        with store.commit(f"profile-copy-{label}") as commit:
            vault.protect(commit)
            if label not in (
                stored_labels := commit.notes.setdefault(PROFILE_COPIES, [])
            ):
                stored_labels.append(label)
                snapshot = get_current_profiles(
                    account_changes, *PII_COLUMNS
                ).selectExpr(f"{len(stored_labels)} AS copy_no", "*")
                commit.write(
                    PROFILE_COPIES, vault.seal(snapshot), APPEND, restricted=True
                )


def erase_requesters(
    store: Store, vault: KeyVault, account_changes: DataFrame
) -> DataFrame:
    """Crypto-shred the profiles of erasure requesters, verify it, and return all snapshots decrypted where possible."""
    requesters = get_erasure_requests(account_changes).select("user_id")
    vault.withdraw(requesters)
    snapshots = vault.unseal(store.read(PROFILE_COPIES))
    readable_profiles = snapshots.filter(
        col("readable") | coalesce(*PII_COLUMNS).isNotNull()
    )
    require_no_violating_rows(
        {
            "readable profiles of erased users": readable_profiles.join(
                requesters, "user_id", "left_semi"
            )
        }
    )
    return snapshots.select("copy_no", "user_id", "readable", *PII_COLUMNS)
