"""Per-user encryption keys for crypto-shredding, stored in a directory that is kept separate from all data.

Backups and superseded files cannot be edited. If all their PII is encrypted, they do not need to be: once a user's
key is revoked, no copy can be decrypted. Only the small key directory then has to be purged.
With :mod:`~fairfunnel.operators.master_keys` it can be backed up too: rewrap the remaining keys after a revocation,
and destroy the previous master key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.operators import encryption
from fairfunnel.operators.constraints import require_no_violating_rows
from fairfunnel.operators.encryption import PII_COLUMNS
from fairfunnel.operators.enrichment import get_distinct_users
from fairfunnel.operators.master_keys import (
    MASTER_KEY_FILE,
    UNWRAPPED,
    MasterKeyring,
    master_id,
)
from fairfunnel.plans.frames import literal_frame
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import APPEND, Commit, Outputs, Store
from fairfunnel.warehouse.erasures import IncompleteErasureError

KEYS, WITHDRAWN = "user_keys", "withdrawn_users"

# Exports use separate keys because they must stay readable until delivered, even after the user is erased.
EXPORT_KEYS = "exports"

# Metadata key under which an encrypted output directory records its key directory.
_KEY_FOLDER = "key_folder"
# Metadata key under which a vault lists the master keys needed to unwrap its active keys.
_MASTER_IDS = "master_ids"


class MasterKeysNotRetiredError(Exception):
    """A revocation was committed, but master keys still in the keyring can unwrap old copies of the revoked keys."""

    def __init__(self, master_ids: Iterable[str]):
        super().__init__(
            f"withdrawn keys can still be unwrapped with {', '.join(sorted(master_ids))}; put a new master key first "
            f"in {MASTER_KEY_FILE}, run rotate_master_key, destroy the earlier ones, then run the job again"
        )


class KeyVault:
    """A directory of user keys. Without a path it is temporary, and its keys are lost when the application ends."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.store = Store(spark, path)

    @classmethod
    def of(cls, tables: Outputs | Commit, purpose: str = "") -> KeyVault | None:
        """Return an output directory's vault, or ``None`` if it is unencrypted. Each ``purpose`` has separate keys."""
        spark = tables.store.spark if isinstance(tables, Commit) else tables.spark
        return (
            cls(spark, f"{tables.notes[_KEY_FOLDER]}/{purpose}")
            if _KEY_FOLDER in tables.notes
            else None
        )

    def protect(self, commit: Commit) -> None:
        """Permanently bind an output directory to this vault."""
        vault_uri = f"{self.store.root.uri}/"
        data_uri = f"{commit.store.root.uri}/"
        if vault_uri.startswith(data_uri) or data_uri.startswith(vault_uri):
            raise ValueError(
                "the keys must be kept apart from the data that they protect"
            )
        if (
            commit.notes.setdefault(_KEY_FOLDER, self.store.root.uri)
            != self.store.root.uri
        ):
            raise ValueError(
                f"{commit.store.root} is sealed with the keys in {commit.notes[_KEY_FOLDER]}"
            )

    def _table(self, name: str, schema: str) -> DataFrame:
        return (
            self.store.read(name)
            if self.store.has(name)
            else literal_frame(self.store.spark, [], schema)
        )

    def _masters(self) -> MasterKeyring:
        """Load the keyring. Fail on missing master keys to avoid adding plaintext keys or treating old ones as lost."""
        keyring = MasterKeyring.of(self.store.spark)
        if missing := sorted({*self.store.notes.get(_MASTER_IDS, ())} - keyring.held):
            raise PermissionError(
                f"{self.store.root} needs master key {', '.join(missing)} in {MASTER_KEY_FILE}"
            )
        return keyring

    @property
    def _stored_keys(self) -> DataFrame:
        return self._table(KEYS, "user_id long, secret_key binary")

    @property
    def keys(self) -> DataFrame:
        """The plaintext ``secret_key`` of every ``user_id`` that has one."""
        keyring = self._masters()
        return (
            self._stored_keys
            if keyring.current == UNWRAPPED
            else keyring.unwrap(self._stored_keys)
        )

    def _never_withdrawn(self, users_df: DataFrame) -> DataFrame:
        return get_distinct_users(users_df).join(
            self._table(WITHDRAWN, "user_id long"), "user_id", "left_anti"
        )

    def seal(self, df: DataFrame, columns: Iterable[str] = PII_COLUMNS) -> DataFrame:
        """Encrypt columns. Keys for new users are committed first, so a crash cannot leave data without its key.

        Users whose key was revoked are not issued a new one, and their values are dropped.
        """
        keyring = self._masters()
        with self.store.commit("key-issue") as commit:
            new_users_df = self._never_withdrawn(df).join(
                self._stored_keys, "user_id", "left_anti"
            )
            commit.write(
                KEYS,
                keyring.wrap(encryption.with_new_keys(new_users_df)),
                APPEND,
                restricted=True,
            )
            commit.notes[_MASTER_IDS] = sorted(
                {*commit.notes.get(_MASTER_IDS, ()), keyring.current}
            )
        return encryption.seal(df, self.keys, columns)

    def unseal(self, df: DataFrame, columns: Iterable[str] = PII_COLUMNS) -> DataFrame:
        """Decrypt columns with the active keys, and add a ``readable`` column."""
        return encryption.unseal(df, self.keys, columns)

    def withdraw(self, users_df: DataFrame) -> DataFrame:
        """Permanently revoke the given users' keys, and return the remaining keys.

        The library never deletes another run's files. If an earlier version of the key table still contains a revoked
        key, this raises until the owner has destroyed the master key that wraps it, or deleted that version.
        """
        keyring = self._masters()
        with self.store.commit("key-withdrawal") as commit:
            revoked_df = materialize(self._never_withdrawn(users_df), into=commit.work)
            commit.write(WITHDRAWN, revoked_df, APPEND)
            if not (
                self.store.has(KEYS)
                and self._stored_keys.join(revoked_df, "user_id", "left_semi").isEmpty()
            ):
                commit.write(
                    KEYS,
                    self._stored_keys.join(revoked_df, "user_id", "left_anti"),
                    restricted=True,
                )
        unretired_master_ids = (
            keyring.held
            & _count_per_master_key(_read_residual_withdrawn_keys(self.store)).keys()
        )
        if UNWRAPPED in unretired_master_ids:
            raise IncompleteErasureError(self.store, [KEYS])
        if unretired_master_ids:
            raise MasterKeysNotRetiredError(unretired_master_ids)
        return self.keys

    def rewrap(self) -> None:
        """Rewrap all keys with the current master key. Encrypted data is unchanged, and a second call is a no-op.

        The previous master keys are about to be destroyed, so the new table is read back and verified before commit.
        """
        keyring = self._masters()
        if self._stored_keys.filter(master_id() != keyring.current).isEmpty():
            return
        with self.store.commit("key-rotation") as commit:
            keys_df = self.keys
            written_df = commit.write(KEYS, keyring.wrap(keys_df), restricted=True)
            require_no_violating_rows(
                {
                    "keys that do not read back": keys_df.exceptAll(
                        keyring.unwrap(written_df)
                    )
                }
            )
            commit.notes[_MASTER_IDS] = [keyring.current]


def _count_per_master_key(stored_keys_df: DataFrame) -> dict[str, int]:
    return dict(stored_keys_df.groupBy(master_id()).count().collect())


def _read_residual_withdrawn_keys(vault: Outputs) -> DataFrame:
    return vault.read_leftovers(KEYS).join(
        vault.read(WITHDRAWN), "user_id", "left_semi"
    )


def list_vaults(spark: SparkSession, key_dir: str) -> list[Outputs]:
    """Return a read-only view of each vault in a key directory, one per purpose that has keys."""
    vaults = (Outputs(spark, path) for path in (key_dir, f"{key_dir}/{EXPORT_KEYS}"))
    if not (existing_vaults := [vault for vault in vaults if vault.has(KEYS)]):
        raise FileNotFoundError(f"{key_dir} is not a key folder")
    return existing_vaults


def build_master_key_report(spark: SparkSession, key_dir: str) -> DataFrame:
    """Report how many active keys and old copies of revoked keys each master key wraps, and the action to take."""
    keyring = MasterKeyring.of(spark)
    active_counts = Counter()
    revoked_counts = Counter()
    for vault in list_vaults(spark, key_dir):
        active_counts.update(_count_per_master_key(vault.read(KEYS)))
        if vault.has(WITHDRAWN):
            revoked_counts.update(
                _count_per_master_key(_read_residual_withdrawn_keys(vault))
            )

    def recommend_action(key_id: str) -> str:
        if key_id not in keyring.held:
            return "restore" if active_counts[key_id] else "none"
        if key_id == UNWRAPPED and revoked_counts[key_id]:
            return "delete_old_copies"
        if key_id == keyring.current:
            return "replace" if revoked_counts[key_id] else "none"
        return "rotate" if active_counts[key_id] else "destroy"

    key_ids = sorted({*active_counts, *revoked_counts, *keyring.held - {UNWRAPPED}})
    rows = [
        (
            key_id,
            key_id == keyring.current,
            active_counts[key_id],
            revoked_counts[key_id],
            recommend_action(key_id),
        )
        for key_id in key_ids
    ]
    schema = "master_id string, is_current boolean, n_keys long, n_withdrawn_copies long, action string"
    return literal_frame(spark, rows, schema)


def encrypt_pii_columns(commit: Commit, df: DataFrame) -> DataFrame:
    """Encrypt the PII columns if the output directory has a vault; otherwise return ``df`` unchanged."""
    return vault.seal(df) if (vault := KeyVault.of(commit)) else df


def decrypt_pii_columns(tables: Outputs | Commit, df: DataFrame) -> DataFrame:
    """Decrypt any encrypted PII columns to strings."""
    encrypted_cols = [
        name for name, dtype in df.dtypes if name in PII_COLUMNS and dtype == "binary"
    ]
    return (
        KeyVault.of(tables).unseal(df, encrypted_cols).drop("readable")
        if encrypted_cols
        else df
    )
