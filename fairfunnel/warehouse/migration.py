"""Build the normalised model from the raw inputs and update it incrementally with each batch.

A migration is the initial load into empty tables and is validated in full. Later batches recompute, rewrite and
validate only the affected facts, sessions, prices, products and users. These subject areas are independent and are
built concurrently. Rows of erased users are filtered out before any other processing.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.operators import dimensions, history
from fairfunnel.operators.constraints import Tables, require_zero_violations
from fairfunnel.operators.enrichment import get_distinct_users, get_overlay_addresses
from fairfunnel.operators.facts import get_valid_deliveries
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.sources.feeds import get_latest_census
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Commit, TableSource
from fairfunnel.sources.upserts import KeyScope
from fairfunnel.warehouse import masters, model
from fairfunnel.warehouse.arrivals import ArrivalLog
from fairfunnel.warehouse.erasures import exclude_erased_users
from fairfunnel.warehouse.fact_table import FACTS, INVALID_EVENTS, load_facts
from fairfunnel.warehouse.history_table import HistoryTable
from fairfunnel.warehouse.key_vault import decrypt_pii_columns
from fairfunnel.warehouse.session_table import (
    SESSION_WEEKS,
    SESSIONS,
    recompute_sessions,
)

PRICES = "product_price_history"
EVENT_ARRIVALS = ArrivalLog("event_arrivals", "week")
CHANGE_ARRIVALS = ArrivalLog("change_arrivals", "year")

# Tables that accumulate across loads, which a migration must therefore rebuild from scratch.
_CUMULATIVE_TABLES = (
    *(FACTS, INVALID_EVENTS, SESSIONS, SESSION_WEEKS, EVENT_ARRIVALS.table),
    *(*masters.PRODUCT_TABLES, PRICES, f"{PRICES}_observations"),
    *(*masters.USER_TABLES, CHANGE_ARRIVALS.table),
)
_LOOKUP_TABLES = ("dim_zip", "dim_brand", "dim_category", "dim_event_type")


def is_migrated(tables: TableSource) -> bool:
    """Return whether the store contains the full model rather than only individually loaded tables."""
    return tables.has(masters.SIGHTINGS)


def write_zip_codes(commit: Commit, areas: DataFrame) -> DataFrame:
    """Write and return ``dim_zip``, quarantining invalid rows."""
    invalid_areas = dimensions.validate_areas(areas).filter("reasons != ''")
    return commit.write_all(
        dim_zip=dimensions.zip_codes(areas), set_aside_zips=invalid_areas
    )["dim_zip"]


def _write_reference_tables(
    commit: Commit, inputs: InputReader, as_of: datetime
) -> None:
    """Write the reference tables from the side inputs. Later batches are validated against these snapshots."""
    catalogue = inputs.or_empty("product_catalogue")
    locations = exclude_erased_users(commit, inputs.locations)
    census = dimensions.census_profile(
        dimensions.parse_census_counts(get_latest_census(inputs.responses))
    )
    product_scope = KeyScope(commit, "product_id")
    skus = dimensions.screen_skus(catalogue)
    # The overlay has no dates, so its addresses are valid from the migration date.
    addresses = get_distinct_users(locations).join(
        get_overlay_addresses(locations), "user_id", "left"
    )
    run_concurrently(
        inputs.spark,
        lambda: commit.sift(
            masters.validate_zip_codes(census, write_zip_codes(commit, inputs.areas)),
            "ref_census_acs",
            "set_aside_census",
        ),
        lambda: product_scope.replace(
            "catalogue_skus", skus.filter("reasons = ''").drop("reasons")
        ),
        lambda: commit.write("set_aside_skus", skus.filter("reasons != ''")),
        lambda: product_scope.replace(
            "catalogue_prices", catalogue.select("product_id", "base_price")
        ),
        lambda: KeyScope(commit, "user_id").replace(
            "overlay_homes",
            addresses.withColumn("valid_from", timestamp_literal(as_of)),
        ),
        lambda: commit.write(
            "dim_event_type",
            dimensions.build_event_type_dimension(inputs.spark).coalesce(1),
        ),
        lambda: commit.write("data_lineage", model.build_lineage(inputs.spark, as_of)),
    )


def _update_prices(commit: Commit, events: DataFrame) -> tuple[DataFrame, HistoryTable]:
    observed_prices = history.offered_prices(events)
    list_prices = KeyScope(
        commit, "product_id", observed_prices if commit.has(PRICES) else None
    ).rows_in("catalogue_prices")
    price_history = HistoryTable(
        PRICES,
        history.PRICE,
        "week",
        partial(history.with_list_price, catalogue=list_prices),
    )
    return price_history.merge(commit, observed_prices), price_history


def _update_activity(
    commit: Commit,
    events: DataFrame,
    as_of: datetime,
    sessions: bool = True,
    redelivered: DataFrame | None = None,
) -> Tables:
    """Load the events and return the matching stored facts, plus their sessions if ``sessions`` is set."""
    all_events = events if redelivered is None else events.unionByName(redelivered)
    (days, facts), _ = run_concurrently(
        events.sparkSession,
        lambda: load_facts(commit, all_events, as_of),
        lambda: EVENT_ARRIVALS.record(commit, events),
    )
    deliveries = get_valid_deliveries(all_events, as_of)
    affected = {FACTS: facts}
    return (
        affected | {SESSIONS: recompute_sessions(commit, deliveries, days)}
        if sessions
        else affected
    )


def apply_batch(
    commit: Commit,
    events: DataFrame,
    changes: DataFrame | None,
    as_of: datetime,
    redelivered: DataFrame | None = None,
) -> DataFrame:
    """Apply new events and account changes to all model tables, and validate the affected rows.

    ``redelivered`` events were loaded previously and are only replayed into the fact table. Returns the price
    history changes.
    """
    is_initial_load, events = not is_migrated(commit), exclude_erased_users(
        commit, events
    )
    changes = None if changes is None else exclude_erased_users(commit, changes)
    activity, (price_changes, price_history), updated_users, *_ = run_concurrently(
        events.sparkSession,
        lambda: _update_activity(commit, events, as_of, redelivered=redelivered),
        lambda: _update_prices(commit, events),
        lambda: masters.update_users(commit, events, changes, as_of),
        lambda: masters.update_products(commit, events, as_of),
        lambda: changes is None or CHANGE_ARRIVALS.record(commit, changes),
    )
    if is_initial_load:
        tables = {table: commit.read(table) for table in model.CORE_MODEL}
    else:
        # Include the parents of all affected rows so that foreign keys can be validated within this subset.
        user_scope = KeyScope(
            commit,
            "user_id",
            get_distinct_users(updated_users.values, *activity.values()),
        )
        product_scope = KeyScope(
            commit,
            "product_id",
            events.select("product_id").union(activity[FACTS].select("product_id")),
        )
        tables = {
            **activity,
            "product": product_scope.rows_in("product"),
            PRICES: price_history.around(commit, price_changes),
        }
        tables |= {
            table: user_scope.rows_in(table)
            for table in ("user", "user_pii", "user_address")
        }
        tables |= {table: commit.read(table) for table in _LOOKUP_TABLES}
    require_zero_violations(
        model.count_constraint_violations(
            tables | {"user_pii": decrypt_pii_columns(commit, tables["user_pii"])},
            as_of,
        )
    )
    return price_changes


def load_events(
    commit: Commit, events: DataFrame, as_of: datetime, sessions: bool = False
) -> None:
    """Load events into the fact table and update any stored tables that must stay consistent with it."""
    if is_migrated(commit):
        apply_batch(commit, events, None, as_of)
    else:
        _update_activity(commit, events, as_of, sessions or commit.has(SESSIONS))


def migrate(
    commit: Commit,
    inputs: InputReader,
    events: DataFrame,
    changes: DataFrame,
    as_of: datetime,
) -> None:
    """Rebuild the full model from the given events, account changes and side inputs."""
    commit.drop(*_CUMULATIVE_TABLES)
    for checkpoint_key in ("warehouse_loads", "weekly_loads"):
        commit.notes.pop(checkpoint_key, None)
    _write_reference_tables(commit, inputs, as_of)
    apply_batch(commit, events, changes, as_of)
