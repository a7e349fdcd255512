"""Incrementally update the user and product master tables.

Both are derived from cumulative tables: the account changes per user and the attribute counts per product. All these
tables are partitioned by key, so a batch recomputes only the affected keys, reads only their partitions, and rewrites
only the partitions in which a row changes.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.validation import rejection_reasons
from fairfunnel.operators import dimensions, history
from fairfunnel.operators.enrichment import get_distinct_users
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.plans.ranking import KeyAssigner, with_surrogate_key
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import Commit
from fairfunnel.sources.upserts import KeyScope
from fairfunnel.warehouse.key_vault import decrypt_pii_columns, encrypt_pii_columns

ACCOUNT_LOG = "account_log"
EMAIL_HOLDERS = "email_holders"
SIGHTINGS = "product_sightings"
USER_TABLES = (
    "user",
    "user_pii",
    "user_address",
    "set_aside_addresses",
    "email_issues",
    ACCOUNT_LOG,
    EMAIL_HOLDERS,
)
PRODUCT_TABLES = ("product", "dim_brand", "dim_category", SIGHTINGS)


def _get_affected_keys(
    commit: Commit, master_table: str, key: str, rows: DataFrame
) -> KeyScope:
    """Return a scope over the keys in ``rows``, or over all keys if ``master_table`` does not exist yet."""
    return KeyScope(commit, key, rows if commit.has(master_table) else None)


def _preserve_stored_column(
    column: str, rows: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    joined = rows.join(
        stored.select(*join_keys, col(column).alias("_stored")), list(join_keys), "left"
    )
    return joined.withColumn(column, coalesce("_stored", column)).select(*rows.columns)


def _make_stable_key_assigner(
    commit: Commit, table: str, read_table: Callable[[str], DataFrame]
) -> KeyAssigner:
    """Return a surrogate key assigner that preserves the keys of rows already in the table."""

    def assign_keys(
        rows: DataFrame, key_column: str, natural_key: Sequence[str]
    ) -> DataFrame:
        return _preserve_stored_column(
            key_column,
            with_surrogate_key(rows, key_column, natural_key, commit.number),
            read_table(table),
            natural_key,
        )

    return assign_keys if commit.has(table) else with_surrogate_key


def _write_master(keys: KeyScope, table: str, rows: DataFrame, as_of: datetime) -> None:
    timestamped = rows.withColumn("created_at", timestamp_literal(as_of))
    if keys.commit.has(table):
        timestamped = _preserve_stored_column(
            "created_at", timestamped, keys.rows_in(table), [keys.key]
        )
    keys.replace(table, timestamped)


def validate_zip_codes(rows: DataFrame, dim_zip: DataFrame) -> DataFrame:
    """Add a ``reasons`` column that flags rows whose ``zip5`` is missing from ``dim_zip``."""
    joined = skew_join(
        rows, dim_zip.select("zip5", lit(True).alias("_known")), ["zip5"]
    )
    return joined.select(
        *rows.columns,
        rejection_reasons({"unknown_zip": col("_known")}).alias("reasons")
    )


def _write_addresses(owners: KeyScope) -> None:
    """Write the address history, falling back to the overlay only for users with no account address."""
    commit = owners.commit
    account_addresses = dimensions.stated_addresses(owners.rows_in(ACCOUNT_LOG))
    fallback_addresses = (
        owners.rows_in("overlay_homes")
        .dropna()
        .join(get_distinct_users(account_addresses), "user_id", "left_anti")
    )
    address_history = history.address_history(
        account_addresses,
        fallback_addresses,
        _make_stable_key_assigner(commit, "user_address", owners.rows_in),
    )
    validated = materialize(
        validate_zip_codes(address_history, commit.read("dim_zip")), into=commit.work
    )
    run_concurrently(
        commit.store.spark,
        partial(
            owners.replace,
            "user_address",
            validated.filter("reasons = ''").drop("reasons"),
        ),
        partial(
            owners.replace, "set_aside_addresses", validated.filter("reasons != ''")
        ),
    )


def _write_profiles(owners: KeyScope) -> DataFrame:
    """Write ``user_pii`` and return all users whose email matches an old or new email of the users in scope."""
    commit = owners.commit
    profiles = dimensions.personal_data(
        decrypt_pii_columns(commit, owners.rows_in(ACCOUNT_LOG))
    )
    affected_emails = email_holders = materialize(
        dimensions.hash_emails(profiles), into=commit.work
    )
    if commit.has("user"):
        affected_emails = email_holders.unionByName(
            dimensions.hash_emails(
                decrypt_pii_columns(commit, owners.rows_in("user_pii"))
            )
        )
    email_scope = _get_affected_keys(commit, "user", "email_hash", affected_emails)
    if commit.has("user"):
        email_holders = email_holders.unionByName(
            owners.apart_from(email_scope.rows_in(EMAIL_HOLDERS))
        )
    run_concurrently(
        commit.store.spark,
        lambda: owners.replace(
            "user_pii", encrypt_pii_columns(commit, profiles), restricted=True
        ),
        lambda: email_scope.replace(EMAIL_HOLDERS, email_holders, restricted=True),
    )
    return email_scope.rows_in(EMAIL_HOLDERS)


def _update_accounts(commit: Commit, changes: DataFrame) -> list[DataFrame]:
    """Append account changes, update the derived tables, and return the users whose master row may be affected."""
    owners = _get_affected_keys(commit, "user", "user_id", changes)
    owners.append(ACCOUNT_LOG, encrypt_pii_columns(commit, changes), restricted=True)
    email_holders, _ = run_concurrently(
        commit.store.spark,
        partial(_write_profiles, owners),
        partial(_write_addresses, owners),
    )
    return [changes, email_holders]


def _find_new_users(commit: Commit, events: DataFrame) -> DataFrame:
    if not commit.has("user"):
        return get_distinct_users(events, commit.read("overlay_homes"))
    user_scope = KeyScope(commit, "user_id", events)
    return user_scope.values.join(user_scope.rows_in("user"), "user_id", "left_anti")


def update_users(
    commit: Commit, events: DataFrame, changes: DataFrame | None, as_of: datetime
) -> KeyScope:
    """Insert new users from the events, apply account changes, and return the scope of recomputed users.

    The scope includes all users sharing an affected email, so duplicate email hashes can be resolved within it.
    """
    new_users, affected_users = run_concurrently(
        commit.store.spark,
        lambda: _find_new_users(commit, events),
        lambda: [] if changes is None else _update_accounts(commit, changes),
    )
    user_ids = get_distinct_users(new_users, *affected_users)
    user_scope = _get_affected_keys(commit, "user", "user_id", user_ids)
    user_ids = user_ids if user_scope.values is None else user_scope.values
    user_pii = decrypt_pii_columns(commit, user_scope.rows_in("user_pii"))
    current_addresses = (
        user_scope.rows_in("user_address")
        .filter("is_current")
        .selectExpr("user_id", "address_id current_address_id")
    )
    users = dimensions.users(user_ids, user_pii, user_scope.rows_in(ACCOUNT_LOG)).join(
        current_addresses, "user_id", "left"
    )
    writes = [partial(_write_master, user_scope, "user", users, as_of)]
    if changes is not None:
        writes.append(
            partial(
                user_scope.replace, "email_issues", dimensions.email_issues(user_pii)
            )
        )
    run_concurrently(commit.store.spark, *writes)
    return user_scope


def build_product_master(
    commit: Commit, attribute_counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Write ``dim_brand`` and ``dim_category`` from ``labels``, and return the observed products with those keys."""
    assign_brand_ids, assign_category_ids = (
        _make_stable_key_assigner(commit, table, commit.read)
        for table in ("dim_brand", "dim_category")
    )
    dim_brand, dim_category = run_concurrently(
        attribute_counts.sparkSession,
        lambda: commit.write("dim_brand", dimensions.brands(labels, assign_brand_ids)),
        lambda: commit.write(
            "dim_category",
            dimensions.categories(labels, assign_category_ids).drop("parent_path"),
        ),
    )
    return dimensions.products(attribute_counts, dim_brand, dim_category)


def _with_stored_labels(commit: Commit, attribute_counts: DataFrame) -> DataFrame:
    if not commit.has("product"):
        return attribute_counts
    brands = commit.read("dim_brand").selectExpr("brand_name AS brand")
    categories = commit.read("dim_category").selectExpr(
        "full_path AS category_code", "source_category_id AS category_id"
    )
    return attribute_counts.unionByName(brands, allowMissingColumns=True).unionByName(
        categories, allowMissingColumns=True
    )


def update_products(commit: Commit, events: DataFrame, as_of: datetime) -> None:
    """Recompute the products referenced by the events. The catalogue only contributes SKUs and list prices."""
    attribute_counts = materialize(
        dimensions.product_sightings(events), into=commit.work
    )
    product_scope = _get_affected_keys(
        commit, "product", "product_id", attribute_counts
    )
    labels = _with_stored_labels(commit, attribute_counts)
    attribute_counts = attribute_counts.filter(isnotnull("product_id"))
    if commit.has(SIGHTINGS):
        combined = attribute_counts.unionByName(product_scope.rows_in(SIGHTINGS))
        attribute_counts = combined.groupBy(*attribute_counts.drop("n").columns).agg(
            F.sum("n").alias("n")
        )
    product_scope.replace(SIGHTINGS, attribute_counts)
    products = build_product_master(
        commit, product_scope.rows_in(SIGHTINGS), labels
    ).drop("brand_name", "category_path")
    _write_master(
        product_scope,
        "product",
        products.join(product_scope.rows_in("catalogue_skus"), "product_id", "left"),
        as_of,
    )
