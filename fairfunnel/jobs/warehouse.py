"""Build, update and query the normalised warehouse."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairfunnel.functions.clock import timestamp_literal, seconds_between
from fairfunnel.functions.validation import holds
from fairfunnel.operators import dimensions, funnels, history
from fairfunnel.operators.enrichment import get_distinct_users
from fairfunnel.operators.facts import (
    extract_distinct_facts,
    first_deliveries,
    get_valid_deliveries,
)
from fairfunnel.plans.frames import count_table_rows
from fairfunnel.plans.skew import apply_with_single_shuffle
from fairfunnel.policy import AS_OF, LATENESS
from fairfunnel.schemas import ACTION_COLUMNS
from fairfunnel.sources.feeds import get_latest_census
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import Store
from fairfunnel.warehouse import batches, masters, migration, model
from fairfunnel.warehouse.erasures import exclude_erased_users
from fairfunnel.warehouse.fact_table import FACTS, INVALID_EVENTS, load_facts
from fairfunnel.warehouse.history_table import HistoryTable
from fairfunnel.warehouse.key_vault import KeyVault

# Lookback window for the first merge: account changes received within it form the initial batch.
ADDRESS_BATCH_AGE = timedelta(weeks=4)

# By default, data received in the last two weeks is loaded in weekly batches after the migration.
LOAD_AGES = (timedelta(weeks=2), timedelta(weeks=1))

CORE_TABLES = (*batches.GROWING_TABLES, "dim_event_type")

ADDRESS_HISTORY = HistoryTable(
    "address_history", history.ADDRESS, "year", history.with_is_current
)
PRICE_HISTORY = HistoryTable(
    "price_history", history.PRICE, "week", history.with_is_current
)


def build_dim_brand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the brand dimension from the event log.

    Each distinct spelling is a separate brand, since merging them is a data steward's decision. Surrogate
    keys depend on the brand names, not on event order.
    """
    return Store(spark, out_dir).publish(
        "dim_brand", dimensions.brands(InputReader(spark, data_dir).events)
    )


def build_dim_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the category dimension as a parent-child hierarchy from dot-separated category codes.

    Every well-formed code and each of its ancestors becomes a node, with its parent key and minimum
    source id. Products without a valid code map to the default node ``unmapped``.
    """
    return Store(spark, out_dir).publish(
        "dim_category", dimensions.categories(InputReader(spark, data_dir).events)
    )


def build_dim_zip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ZIP dimension with codes normalised to five digits, and quarantine invalid rows.

    Missing leading zeros are restored and suffixes are dropped. A valid row has a city and a two-letter
    state. Rows are deduplicated by ZIP code, keeping the first in alphabetical order.
    """
    with Store(spark, out_dir).commit("dim_zip") as commit:
        migration.write_zip_codes(commit, InputReader(spark, data_dir).areas)
    return commit.store.read("dim_zip")


def build_census_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the census reference table of population, income and population shares per ZIP code and year.

    Uses only the latest valid API response for each year. Shares are percentages. Values that are out of
    range or that the API marks as unavailable are set to null.
    """
    counts_df = dimensions.parse_census_counts(
        get_latest_census(InputReader(spark, data_dir).responses)
    )
    return Store(spark, out_dir).publish(
        "ref_census_acs", dimensions.census_profile(counts_df)
    )


def build_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the pseudonymised user master table, with raw PII in a separate restricted table.

    Each user in the events, locations or account changes gets a row with an email hash, signup date and
    current ZIP code. Malformed emails are not hashed, and a duplicate email is assigned only to the lowest
    user id. Both cases are reported in ``email_issues``.
    """
    inputs = InputReader(spark, data_dir)
    changes_df = inputs.account_changes
    user_ids_df = get_distinct_users(inputs.events, inputs.locations, changes_df)
    current_addresses_df = dimensions.get_current_addresses(
        changes_df
    ).withColumnRenamed("zip5", "current_zip5")
    with Store(spark, out_dir).commit("user") as commit:
        user_pii_df = commit.write(
            "user_pii", dimensions.personal_data(changes_df), restricted=True
        )
        users_df = dimensions.users(user_ids_df, user_pii_df, changes_df).join(
            current_addresses_df, "user_id", "left"
        )
        commit.write_all(
            user=users_df, email_issues=dimensions.email_issues(user_pii_df)
        )
    return commit.store.read("user")


def build_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the product master table, with one row per product, and the dimensions it references.

    Each product is assigned the most frequent brand and well-formed category in its events. Ties are
    broken alphabetically.
    """
    observations_df = materialize(
        dimensions.product_sightings(InputReader(spark, data_dir).events)
    )
    with Store(spark, out_dir).commit("product") as commit:
        commit.write(
            "product",
            masters.build_product_master(commit, observations_df, observations_df),
        )
    return commit.store.read("product")


def build_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the session dimension, which every fact row references.

    Returns each session's time range and fact count. A session is assigned to the user of its first fact;
    ``n_users`` greater than 1 indicates a shared session.
    """
    valid_events_df = get_valid_deliveries(InputReader(spark, data_dir).events, as_of)
    sessions_df = apply_with_single_shuffle(
        valid_events_df,
        ["session_uuid"],
        lambda df: dimensions.sessions(first_deliveries(df)),
    )
    return Store(spark, out_dir).publish("dim_session", sessions_df)


def build_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each user's SCD Type 2 address history, with a new version for every address change.

    Validity intervals have no gaps or overlaps, and the latest is open-ended. They are based on effective
    time, not arrival time. Invalid ZIP codes are ignored.
    """
    addresses_df = dimensions.stated_addresses(
        InputReader(spark, data_dir).account_changes
    )
    return Store(spark, out_dir).publish(
        "user_address", history.address_history(addresses_df)
    )


def build_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each product's SCD Type 2 price history from event prices.

    A price is valid from its first event until an event has a different price; timestamp ties use the highest
    price. Negative prices are ignored. ``list_price`` is populated where the catalogue price differs.
    """
    inputs = InputReader(spark, data_dir)
    price_history_df = history.with_list_price(
        history.price_history(inputs.events), inputs.catalogue
    )
    return Store(spark, out_dir).publish("product_price_history", price_history_df)


def merge_address_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge new account changes into the stored address history, and return the changed rows.

    A backdated change can split, shift or remove validity intervals, so each returned row is an insert,
    update or delete. The first run initialises the history as of four weeks before ``as_of``.
    """
    changes_df = InputReader(spark, data_dir).account_changes
    is_recent = holds(
        col("received_at") >= timestamp_literal(as_of - ADDRESS_BATCH_AGE)
    )
    return ADDRESS_HISTORY.catch_up(
        Store(spark, out_dir), changes_df, dimensions.stated_addresses, is_recent
    )


def merge_late_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving events into the stored price history, and return the inserts, updates and deletes.

    The first run initialises the history from events that arrived within ten minutes, then merges the
    rest. Subsequent runs merge all unprocessed prices, regardless of arrival time.
    """
    events_df = InputReader(spark, data_dir).events
    is_late = holds(
        seconds_between("event_time", "received_at") > LATENESS.total_seconds()
    )
    return PRICE_HISTORY.catch_up(
        Store(spark, out_dir), events_df, history.offered_prices, is_late
    )


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each event's price with the price history, and flag whether the product was on sale.

    Facts store a denormalised price, which is validated against the price in effect at the event time.
    ``status`` is match, mismatch or no_history. A product is on sale when priced below its list price.
    """
    inputs = InputReader(spark, data_dir)
    events_df = inputs.events.select(*ACTION_COLUMNS, "price")
    return history.reconcile(
        events_df, materialize(history.price_history(events_df)), inputs.catalogue
    )


def user_funnel(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count view, cart and purchase facts per user.

    This is equivalent to the warehouse's funnel view, so invalid and duplicate events are excluded.
    """
    return funnels.compute_user_funnels(
        extract_distinct_facts(InputReader(spark, data_dir).events, as_of)
    )


def category_revenue_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up purchase revenue to every level of the category hierarchy.

    Each purchase fact contributes to its product's catalogue category, all ancestor categories, and the
    grand total ``(all)`` at level 0.
    """
    inputs = InputReader(spark, data_dir)
    return funnels.compute_category_revenue(
        extract_distinct_facts(inputs.events, as_of), inputs.catalogue
    )


def fact_event_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the deduplicated fact table from the full event log, and quarantine invalid rows.

    Surrogate keys depend only on the fact rows. The store's metadata records fact, duplicate and
    quarantined row counts, which sum to the input row count.
    """
    store = Store(spark, out_dir)
    with store.commit("full-load") as commit:
        commit.drop(FACTS, INVALID_EVENTS)
        if not migration.is_migrated(commit):
            commit.drop(migration.EVENT_ARRIVALS.table)
            commit.notes.pop("weekly_loads", None)
        load_facts(
            commit,
            exclude_erased_users(commit, InputReader(spark, data_dir).events),
            as_of,
        )
    return store.read(FACTS).drop("received_at")


def fact_event_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append events to the fact table in batches by arrival week, oldest first, and return load statistics.

    Each batch commits its facts, quarantined rows and load record atomically, so an interrupted run resumes
    cleanly and replaying a batch is idempotent. New rows are detected by content, so late rows can be added
    to a week that is already loaded. In a migrated warehouse, missing parent rows are inserted as well.
    """
    return batches.load_weekly(
        Store(spark, out_dir), InputReader(spark, data_dir).events, as_of
    )


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    keys_dir: str | None = None,
) -> DataFrame:
    """Migrate the denormalised event log and its side inputs into the normalised warehouse.

    Rows that violate a constraint are quarantined with their rejection reasons. All tables are validated
    and then published together with their lineage. Registers the views ``v_user_funnel`` and
    ``v_event_with_demographics`` in the Spark session. Returns the row count of each core table.

    If ``keys_dir`` is set, this and all later loads encrypt emails, names and phone numbers with per-user keys
    stored there. Erasure then revokes the key (crypto-shredding), which also covers backups and superseded files.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit("migration") as commit:
        if keys_dir:
            KeyVault(spark, keys_dir).protect(commit)
        migration.migrate(commit, inputs, inputs.events, inputs.account_changes, as_of)
    model.register_views(store)
    return count_table_rows({table: store.read(table) for table in CORE_TABLES})


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Incrementally load new events and account changes, matching the result of a full migration.

    The input is split into batches by arrival time at ``cutoffs``, by default two weeks and one week before
    ``as_of``. If no warehouse exists yet, the first batch runs as a migration. Each batch is validated and
    published atomically, and retained rows keep their surrogate keys. Returns the total, added and removed
    row counts per load and table.
    """
    cutoffs = [as_of - age for age in LOAD_AGES] if cutoffs is None else cutoffs
    return batches.load_warehouse(
        Store(spark, out_dir), InputReader(spark, data_dir), cutoffs, as_of
    )
