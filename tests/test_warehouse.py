"""Tests for warehouse key constraints and for crash recovery and idempotency of loads and merges."""

import hashlib
import stat
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fairfunnel.jobs import maintenance, warehouse
from fairfunnel.operators import dimensions
from fairfunnel.operators.constraints import ConstraintError
from fairfunnel.plans import layout, ranking, skew
from fairfunnel.policy import AS_OF
from fairfunnel.schemas import TABLES
from fairfunnel.session import with_shuffle_partitions
from fairfunnel.sources.store import APPEND, Store
from fairfunnel.sources.upserts import KEY_BUCKETS
from fairfunnel.warehouse import model
from fairfunnel.warehouse.fact_table import FACTS, INVALID_EVENTS
from fairfunnel.warehouse.migration import apply_batch
from tests.faults import crash_at_commit, unreadable
from tests.tables import (
    timestamp_at,
    count_row_values,
    make_account_change,
    column,
    collect_dicts,
    make_event,
    list_parquet_files,
    create_input_df,
    location,
    read_table,
    session,
    collect_sorted_tuples,
)


def test_product_foreign_keys_match_independently_built_dimensions(
    spark, odd_shop, make_shop
):
    reordered_shop = make_shop(
        ecommerce_events=read_table(odd_shop, "ecommerce_events")[::-1]
    )
    brands = collect_sorted_tuples(warehouse.build_dim_brand(spark, reordered_shop))
    categories = collect_dicts(warehouse.build_dim_category(spark, reordered_shop))
    paths = {row["category_id"]: row["full_path"] for row in categories}
    assert len(dict(brands)) == len(brands) and len(paths) == len(categories)
    assert all(paths.get(row["parent_id"]) == row["parent_path"] for row in categories)
    for product in collect_dicts(warehouse.build_products(spark, odd_shop)):
        assert dict(brands).get(product["brand_id"]) == product["brand_name"]
        assert paths[product["category_id"]] == product["category_path"]


def test_pii_is_isolated_and_email_issues_are_reported(spark, make_shop, out):
    # All names and email addresses are synthetic.
    emails = {1: "Ada@Example.org", 2: "ada@example.org", 3: "not an address"}
    changes = [
        make_account_change(
            user, user, timestamp_at(), email=email, full_name="Ada Example"
        )
        for user, email in emails.items()
    ]
    users_df = warehouse.build_users(spark, make_shop(account_changes=changes), out)
    digest = hashlib.sha256(b"ada@example.org").hexdigest()
    assert collect_sorted_tuples(users_df, "user_id", "email_hash") == [
        (1, digest),
        (2, None),
        (3, None),
    ]
    store = Store(spark, out)
    expected_issues = [
        (1, "shared_email", 1),
        (2, "shared_email", 1),
        (3, "malformed_email", None),
    ]
    assert collect_sorted_tuples(store.read("email_issues")) == expected_issues
    assert not {"email", "full_name", "phone"} & set(store.read("user").columns)
    assert column(store.read("user_pii"), "full_name") == ["Ada Example"] * 3
    assert all("/restricted/" in file for file in store.read("user_pii").inputFiles())
    assert stat.S_IMODE(Path(out, "restricted").stat().st_mode) == 0o700


def test_facts_are_unique_and_load_counts_reconcile_with_input(
    strained, odd_shop, out, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_CELL", 40)
    facts = collect_dicts(warehouse.fact_event_load(strained, odd_shop, out))
    assert (
        len(count_row_values(facts, "event_id"))
        == len(count_row_values(facts, "event_hash"))
        == len(facts)
    )
    store = Store(strained, out)
    counts = store.notes["load"]
    assert (counts["n_inserted"], counts["n_rejected"]) == (
        len(facts),
        store.read(INVALID_EVENTS).count(),
    )
    assert len(facts) + counts["n_duplicates"] + counts["n_rejected"] == len(
        read_table(odd_shop, "ecommerce_events")
    )
    assert "" not in column(store.read(INVALID_EVENTS), "reasons")


WEEKLY_ARRIVALS = [
    make_event(),
    make_event(received_at=timestamp_at(5)),
    make_event(price=-1, received_at=timestamp_at(days=1)),
    make_event(user_id=2, received_at=timestamp_at(days=7)),
    make_event(event_time=timestamp_at(1), received_at=timestamp_at(days=8)),
    make_event(event_time=timestamp_at(days=8)),
]
WEEKLY_REPORT = [(date(2024, 12, 2), 3, 1, 1, 1, 1), (date(2024, 12, 9), 3, 0, 1, 2, 3)]


@pytest.mark.parametrize(("published", "broadcast_limit"), [(False, 1_000), (True, 0)])
def test_incremental_load_resumes_after_crash(
    spark, make_shop, out, monkeypatch, published, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    shop = make_shop(ecommerce_events=WEEKLY_ARRIVALS)
    with crash_at_commit(1, published):
        warehouse.fact_event_incremental_load(spark, shop, out)
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                warehouse.fact_event_incremental_load(spark, shop, out)
            )
            == WEEKLY_REPORT
        )
    facts_df = Store(spark, out).read(FACTS)
    assert collect_sorted_tuples(facts_df, "event_time", "user_id") == [
        (timestamp_at(), 1),
        (timestamp_at(1), 1),
        (timestamp_at(days=8), 1),
    ]
    assert len(count_row_values(facts_df, "event_id")) == 3
    assert column(Store(spark, out).read(INVALID_EVENTS), "reasons") == [
        "negative_price"
    ]


def test_incremental_load_continues_partially_loaded_week(spark, make_shop, out):
    warehouse.fact_event_incremental_load(
        spark, make_shop(ecommerce_events=WEEKLY_ARRIVALS[:1]), out
    )
    report_df = warehouse.fact_event_incremental_load(
        spark, make_shop(ecommerce_events=WEEKLY_ARRIVALS), out
    )
    assert collect_sorted_tuples(report_df) == WEEKLY_REPORT
    extended_shop = make_shop(
        ecommerce_events=[*WEEKLY_ARRIVALS, make_event(), make_event(product_id=2)]
    )
    report_df = warehouse.fact_event_incremental_load(spark, extended_shop, out)
    assert collect_sorted_tuples(report_df) == [
        (date(2024, 12, 2), 5, 1, 2, 2, 4),
        WEEKLY_REPORT[1],
    ]


def test_loading_new_week_does_not_read_other_date_partitions(spark, make_shop, out):
    warehouse.fact_event_incremental_load(
        spark, make_shop(ecommerce_events=WEEKLY_ARRIVALS[:3]), out
    )
    with unreadable(list_parquet_files(out)):
        report_df = warehouse.fact_event_incremental_load(
            spark, make_shop(ecommerce_events=WEEKLY_ARRIVALS[-1:]), out
        )
    assert collect_sorted_tuples(report_df) == [
        WEEKLY_REPORT[0],
        (date(2024, 12, 9), 1, 0, 0, 1, 2),
    ]


def test_fact_ids_are_independent_of_duplicates_shuffle_partitions_and_prior_loads(
    spark, make_shop, out
):
    events = [
        make_event(event_time=timestamp_at(second), product_id=second % 7)
        for second in range(60_000)
    ]
    facts = count_row_values(
        warehouse.fact_event_load(spark, make_shop(ecommerce_events=events), out)
    )
    shop_with_duplicates = make_shop(ecommerce_events=events * 2)
    assert (
        count_row_values(
            warehouse.fact_event_load(
                with_shuffle_partitions(spark, 3), shop_with_duplicates, out
            )
        )
        == facts
    )
    assert len({event_id for event_id, *_ in facts}) == len(events)


def test_facts_in_same_hash_bucket_get_unique_ids_across_loads(
    spark, make_shop, out, monkeypatch
):
    monkeypatch.setattr(ranking, "_CELL_BITS", 1)
    events = [
        make_event(product_id=product, received_at=timestamp_at(days=7 * (product % 2)))
        for product in range(20)
    ]
    warehouse.fact_event_incremental_load(
        spark, make_shop(ecommerce_events=events), out
    )
    assert len(count_row_values(Store(spark, out).read(FACTS), "event_id")) == 20


def test_late_price_splits_interval_and_crash_preserves_previous_history(
    spark, make_shop, out
):
    on_time_events = [
        make_event(event_time=timestamp_at(second), price=price)
        for second, price in [(0, 5), (20, 5), (40, 7)]
    ]
    late_events = [
        make_event(
            event_time=timestamp_at(second),
            price=price,
            received_at=timestamp_at(days=1),
        )
        for second, price in [(10, 6), (30, 7)]
    ]
    shop = make_shop(ecommerce_events=on_time_events + late_events)

    def read_price_history():
        return collect_sorted_tuples(
            Store(spark, out).read("price_history"), "valid_from", "price"
        )

    with crash_at_commit(1):
        warehouse.merge_late_prices(spark, shop, out)
    assert read_price_history() == [(timestamp_at(0), 5), (timestamp_at(40), 7)]
    assert collect_sorted_tuples(
        warehouse.merge_late_prices(spark, shop, out).drop("product_id")
    ) == [
        (timestamp_at(0), "update", 5, timestamp_at(10)),
        (timestamp_at(10), "insert", 6, timestamp_at(20)),
        (timestamp_at(20), "insert", 5, timestamp_at(30)),
        (timestamp_at(30), "insert", 7, None),
        (timestamp_at(40), "delete", 7, None),
    ]
    assert warehouse.merge_late_prices(spark, shop, out).isEmpty()
    assert read_price_history() == [
        (timestamp_at(0), 5),
        (timestamp_at(10), 6),
        (timestamp_at(20), 5),
        (timestamp_at(30), 7),
    ]
    next_day_events = [
        make_event(event_time=timestamp_at(days=2), price=8),
        *(row | {"received_at": timestamp_at(days=2)} for row in late_events),
    ]
    changes_df = warehouse.merge_late_prices(
        spark, make_shop(ecommerce_events=next_day_events), out
    )
    assert collect_sorted_tuples(changes_df, "valid_from", "action") == [
        (timestamp_at(30), "update"),
        (timestamp_at(days=2), "insert"),
    ]


def test_address_merge_matches_full_rebuild_with_one_current_row_per_user(
    spark, odd_shop, out
):
    warehouse.merge_address_changes(spark, odd_shop, out)
    merged_df = Store(spark, out).read("address_history")
    rebuilt_df = warehouse.build_address_history(spark, odd_shop)
    assert count_row_values(merged_df) == count_row_values(
        rebuilt_df, *merged_df.columns
    )
    assert column(merged_df.filter("is_current"), "user_id") == sorted(
        set(column(merged_df, "user_id"))
    )
    assert len(count_row_values(rebuilt_df, "address_id")) == rebuilt_df.count()


def test_incremental_merges_match_full_rebuild_regardless_of_arrival_time(
    spark, make_shop, out
):
    rng = Random(3)
    timestamps = [
        (
            timestamp_at(days=rng.randrange(-400, 40, 5)),
            rng.choice([timestamp_at(), timestamp_at(days=1)]),
        )
        for _ in range(90)
    ]
    events = [
        make_event(
            event_time=event_time,
            received_at=received_at,
            product_id=rng.randint(1, 2),
            price=rng.randint(1, 2),
        )
        for event_time, received_at in timestamps
    ]
    address_changes = [
        make_account_change(
            -n * (-1) ** n,
            n % 2,
            event_time,
            received_at=received_at,
            zip=rng.choice(["501", "502"]),
        )
        for n, (event_time, received_at) in enumerate(timestamps)
    ]
    for n_rows in (60, 87, 90):
        shop = make_shop(
            ecommerce_events=events[:n_rows], account_changes=address_changes[:n_rows]
        )
        warehouse.merge_late_prices(spark, shop, out)
        warehouse.merge_address_changes(spark, shop, out)
    for table, rebuild in [
        ("price_history", warehouse.build_price_history),
        ("address_history", warehouse.build_address_history),
    ]:
        merged_df = Store(spark, out).read(table).drop("is_current")
        assert count_row_values(merged_df) == count_row_values(
            rebuild(spark, shop), *merged_df.columns
        )


def test_price_merge_does_not_read_weeks_before_earliest_event(spark, make_shop, out):
    events = [
        make_event(event_time=timestamp_at(days=day), price=price)
        for day, price in [(0, 1), (1, 2), (15, 2)]
    ]
    warehouse.merge_late_prices(spark, make_shop(ecommerce_events=events), out)
    with unreadable(
        [file for file in list_parquet_files(out) if "utc_day=2024-12-02" in file.parts]
    ):
        changes_df = warehouse.merge_late_prices(
            spark,
            make_shop(ecommerce_events=[make_event(event_time=timestamp_at(days=14))]),
            out,
        )
    expected = [
        (timestamp_at(days=1), "update", 2),
        (timestamp_at(days=14), "insert", 10),
        (timestamp_at(days=15), "insert", 2),
    ]
    assert (
        collect_sorted_tuples(changes_df, "valid_from", "action", "price") == expected
    )


def read_tables_with_natural_keys(store):
    """Return all model tables with surrogate keys replaced by natural keys, along with the key mappings."""
    table_names = (
        *model.CORE_MODEL,
        INVALID_EVENTS,
        "set_aside_addresses",
        "email_issues",
        "session_weeks",
    )
    tables = {table: collect_dicts(store.read(table)) for table in table_names}
    brands = {row["brand_id"]: row["brand_name"] for row in tables["dim_brand"]}
    paths = {row["category_id"]: row["full_path"] for row in tables["dim_category"]}
    address_keys = {
        row["address_id"]: (row["user_id"], row["valid_from"])
        for row in tables["user_address"]
    }
    event_hashes = {row["event_id"]: row["event_hash"] for row in tables[FACTS]}
    key_mappings = {
        "brand_id": brands,
        "category_id": paths,
        "parent_id": paths,
        "event_id": event_hashes,
    }
    key_mappings |= {"address_id": address_keys, "current_address_id": address_keys}
    resolved_tables = {
        table: count_row_values(
            {
                name: (
                    key_mappings[name].get(row[name])
                    if name in key_mappings
                    else row[name]
                )
                for name in sorted(row)
            }
            for row in rows
        )
        for table, rows in tables.items()
    }
    return resolved_tables, key_mappings


def test_incremental_batches_match_full_migration_and_preserve_surrogate_keys(
    spark, make_shop, tmp_path, out
):
    # All users and addresses are synthetic.
    side_inputs = {
        "zip_reference": [
            {"zip": code, "city": "Exampleton", "state_code": "ZZ"}
            for code in ("01234", "90210")
        ],
        "user_location": [location(2, 0), location(8, 0, "junk")],
        "product_catalogue": [{"product_id": 2, "sku": "A", "base_price": 20}],
    }
    events = [
        make_event(
            event_time=timestamp_at(10), received_at=timestamp_at(50), user_id=5
        ),
        make_event(event_time=timestamp_at(30), price=12),
    ]
    changes = [
        make_account_change(1, 5, timestamp_at(), zip="90210", email="ada@example.org")
    ]
    changes += [
        make_account_change(user, user, timestamp_at(), email="shared@example.org")
        for user in (11, 12, 13)
    ]
    initial_shop = make_shop(
        ecommerce_events=events, account_changes=changes, **side_inputs
    )
    warehouse.warehouse_migration(spark, initial_shop, out)
    _, ids_before = read_tables_with_natural_keys(Store(spark, out))

    events += [
        make_event(event_time=timestamp_at(10), user_id=6),
        *[
            make_event(
                event_time=timestamp_at(20),
                price=12,
                brand="bolt",
                category_code="toys.cars",
                received_at=timestamp_at(days=9),
            )
        ]
        * 4,
        make_event(
            event_time=timestamp_at(days=-9),
            user_id=7,
            product_id=2,
            received_at=timestamp_at(days=9),
        ),
        make_event(user_session=session(2), price=-1),
    ]
    changes += [
        make_account_change(
            2, 2, timestamp_at(-5), zip="90210", email="Ada@example.org"
        ),
        make_account_change(3, 5, timestamp_at(days=9), zip="77777"),
    ]
    changes += [make_account_change(4, 11, timestamp_at(1), email="moved@example.org")]
    full_shop = make_shop(
        ecommerce_events=events, account_changes=changes, **side_inputs
    )
    with crash_at_commit(1, published=True):
        warehouse.warehouse_incremental_load(
            spark, full_shop, out, cutoffs=[timestamp_at(days=7)]
        )
    for _ in range(2):
        report_df = warehouse.warehouse_incremental_load(
            spark, full_shop, out, cutoffs=[timestamp_at(days=7)]
        )
        price_report_df = report_df.filter("table_name = 'product_price_history'").drop(
            "table_name"
        )
        assert collect_sorted_tuples(price_report_df) == [(0, 2, 0, 0), (1, 3, 2, 1)]

    warehouse.warehouse_migration(spark, full_shop, str(tmp_path / "whole"))
    tables, ids_after = read_tables_with_natural_keys(Store(spark, out))
    assert (
        tables
        == read_tables_with_natural_keys(Store(spark, str(tmp_path / "whole")))[0]
    )
    removed_keys = {
        natural_key
        for name, ids in ids_before.items()
        for _, natural_key in ids.items() - ids_after[name].items()
    }
    assert removed_keys == {
        (2, AS_OF)
    }, "only the overlay's address goes, now that the user has stated one"


def test_small_batch_does_not_read_or_rewrite_files_for_unaffected_keys(
    spark, make_shop, out
):
    session_with_buckets = spark.newSession()
    session_with_buckets.conf.set(KEY_BUCKETS, "16")
    events = [
        make_event(
            user_id=n,
            product_id=n,
            user_session=session(n),
            event_time=timestamp_at(days=-7 * n),
        )
        for n in range(12)
    ]
    side_inputs = {
        "account_changes": [
            make_account_change(
                n, n, timestamp_at(), zip="01234", email=f"made.up.{n}@example.org"
            )
            for n in range(12)
        ],
        "product_catalogue": [
            {"product_id": n, "sku": f"S{n}", "base_price": 9} for n in range(12)
        ],
        "zip_reference": [{"zip": "01234", "city": "Exampleton", "state_code": "ZZ"}],
    }
    warehouse.warehouse_migration(
        session_with_buckets, make_shop(ecommerce_events=events, **side_inputs), out
    )

    def has_only_unaffected_keys(file):
        columns = pq.ParquetFile(file).read().to_pydict()
        keys = {
            *columns.get("user_id", []),
            *columns.get("product_id", []),
            *columns.get("session_uuid", []),
        }
        return keys and not keys & {0, session(0)}

    unaffected_files = set(filter(has_only_unaffected_keys, list_parquet_files(out)))
    store = Store(spark, out)
    tables_with_unaffected_files = {
        next(part for part in file.parts if part.endswith(".parquet"))
        for file in unaffected_files
    }
    assert {
        f"{table}.parquet"
        for table in ("user", "product", "dim_session", "product_price_history")
    } < tables_with_unaffected_files
    batch_events = [
        make_event(
            user_id=0,
            product_id=0,
            user_session=session(0),
            event_time=timestamp_at(5),
            price=11,
        )
    ]
    name_changes = [
        make_account_change(
            99, 0, timestamp_at(5), full_name="Made Up", email="made.up.0@example.org"
        )
    ]
    with unreadable(unaffected_files), store.commit("batch") as commit:
        apply_batch(
            commit,
            create_input_df(spark, "ecommerce_events", batch_events),
            create_input_df(spark, "account_changes", name_changes),
            AS_OF,
        )
    assert unaffected_files < list_parquet_files(out)
    assert column(store.read("dim_session"), "n_events") == [1] * 11 + [2]
    assert column(store.read("user_pii"), "full_name") == [None] * 11 + ["Made Up"]
    assert all(column(maintenance.warehouse_integrity(spark, out), "passed"))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ConstraintError, match=r"fact_event \(user_id\): 1"
    ):
        build_users = dimensions.users
        patch.setattr(
            dimensions, "users", lambda *sources: build_users(*sources).limit(0)
        )
        with store.commit("batch") as commit:
            apply_batch(
                commit,
                create_input_df(spark, "ecommerce_events", [make_event(user_id=404)]),
                None,
                AS_OF,
            )


@pytest.fixture(scope="module")
def migrated(spark, odd_shop, tmp_path_factory):
    """Return a warehouse store built by retrying a migration that crashed."""
    out = str(tmp_path_factory.mktemp("warehouse"))
    with crash_at_commit(0):
        warehouse.warehouse_migration(spark, odd_shop, out)
    assert Store(spark, out).tables() == []
    warehouse.warehouse_migration(spark, odd_shop, out)
    return Store(spark, out)


def test_migrated_warehouse_views_are_queryable_with_sql(spark, odd_shop, migrated):
    model.register_views(migrated)
    assert count_row_values(
        spark.sql("SELECT * FROM v_user_funnel")
    ) == count_row_values(warehouse.user_funnel(spark, odd_shop))
    assert count_row_values(
        spark.table("v_event_with_demographics"), "event_id"
    ) == count_row_values(migrated.read(FACTS), "event_id")
    assert not {"brand", "category_code", "category_id"} & set(
        migrated.read(FACTS).columns
    )


def test_lineage_references_existing_columns(migrated):
    links = collect_dicts(migrated.read("data_lineage"))
    target_columns = {
        table: migrated.read(table).columns for table in migrated.tables()
    }
    assert all(
        link["source_column"] in TABLES[link["source_table"]].names for link in links
    )
    assert all(
        link["target_column"] in target_columns[link["target_table"]] for link in links
    )
    assert {link["target_table"] for link in links} >= set(warehouse.CORE_TABLES) - {
        "dim_event_type"
    }


def test_detects_each_type_of_constraint_violation(migrated):
    tables = {
        table: migrated.read(table) for table in (FACTS, "product", "dim_session")
    }
    invalid_df = (
        tables[FACTS]
        .limit(1)
        .selectExpr("* EXCEPT (product_id, price_at_event)", "404L AS product_id")
    )
    tables[FACTS] = tables[FACTS].unionByName(invalid_df, allowMissingColumns=True)
    violations = {
        name: n
        for name, n in model.count_constraint_violations(tables, AS_OF).items()
        if n
    }
    assert violations == {
        "primary key of fact_event (event_id)": 1,
        "unique key of fact_event (event_hash)": 1,
        "foreign key of fact_event (product_id)": 1,
        "checks of fact_event (not_null, price_not_negative, event_not_future)": 1,
    }


def test_drift_between_separately_loaded_tables_is_reported(spark, migrated, out):
    with Store(spark, out).commit("copy") as commit:
        commit.write("dim_brand", migrated.read("dim_brand"))
    assert all(column(maintenance.warehouse_integrity(spark, out), "passed"))
    with Store(spark, out).commit("copy") as commit:
        commit.write("dim_brand", migrated.read("dim_brand").limit(2), APPEND)
    assert column(maintenance.warehouse_integrity(spark, out), "n_offenders") == [
        0,
        2,
        2,
    ]


def test_migration_with_foreign_key_violation_publishes_no_tables(
    spark, make_shop, out, monkeypatch
):
    build_sessions = dimensions.sessions
    monkeypatch.setattr(
        dimensions, "sessions", lambda facts_df: build_sessions(facts_df).limit(0)
    )
    shop = make_shop(ecommerce_events=[make_event()], product_catalogue=None)
    with pytest.raises(
        ConstraintError, match=r"foreign key of fact_event \(session_uuid\): 1"
    ):
        warehouse.warehouse_migration(spark, shop, out)
    assert Store(spark, out).tables() == []


def test_migration_enriches_from_side_inputs_and_quarantines_invalid_records(
    spark, make_shop, out
):
    shop = make_shop(
        account_changes=[
            make_account_change(1, 1, timestamp_at(), zip="90210"),
            make_account_change(2, 3, timestamp_at(), zip="77777"),
        ],
        user_location=[location(1, 0, "1234"), location(2, 0, "1234")],
        zip_reference=[
            {"zip": code, "city": "Exampleton", "state_code": "ZZ"}
            for code in ("01234", "90210", "junk")
        ],
        ecommerce_events=[make_event(product_id=product) for product in (1, 2, 3)],
        product_catalogue=[
            {"product_id": product, "sku": "A", "base_price": 10 * product}
            for product in (1, 2)
        ],
    )
    warehouse.warehouse_migration(spark, shop, out, as_of=AS_OF + timedelta(days=1))
    store = Store(spark, out)
    addresses = collect_sorted_tuples(
        store.read("user_address"), "user_id", "zip5", "valid_from"
    )
    assert addresses == [
        (1, "90210", timestamp_at()),
        (2, "01234", AS_OF + timedelta(days=1)),
    ]
    assert collect_sorted_tuples(
        store.read("set_aside_addresses"), "user_id", "reasons"
    ) == [(3, "unknown_zip")]
    assert collect_sorted_tuples(store.read("set_aside_zips"), "zip", "reasons") == [
        ("junk", "bad_zip")
    ]
    assert collect_sorted_tuples(store.read("product"), "product_id", "sku") == [
        (1, "A"),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_tuples(store.read("set_aside_skus")) == [
        (2, "A", "shared_sku")
    ]
    assert collect_sorted_tuples(
        store.read("product_price_history"), "product_id", "list_price"
    ) == [(1, None), (2, 20), (3, None)]
