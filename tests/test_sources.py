"""File readers and writers preserve data and parse it without guessing values."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from fairfunnel.jobs import acquisition, analysis
from fairfunnel.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from fairfunnel.sources import csv_files, event_exports, feeds
from fairfunnel.sources.inputs import EXPORT_FOLDER, InputReader
from fairfunnel.sources.store import Store
from tests.faults import simulate_new_run
from tests.tables import (
    timestamp_at,
    count_row_values,
    column,
    collect_dicts,
    make_event,
    create_input_df,
    read_table,
    collect_sorted_tuples,
)

HEADER = ",".join(EVENT_COLUMNS)


def write_files(directory: Path, files: dict[str, str]) -> None:
    directory.mkdir(parents=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())


def read_csv_lines(directory: str) -> list[str]:
    return [
        line
        for part_file in sorted(Path(directory).glob("*.csv"))
        for line in part_file.read_text().splitlines()
    ]


def test_malformed_values_do_not_drop_rows_or_affect_other_fields(spark, tmp_path):
    # These malformed lines are synthetic test data.
    lines = [
        HEADER,
        '2024-12-02 00:00:01 UTC,view,1,2,a.b,"say ""hi"", twice",1.005,3,s',
        "",
        "2024-02-30 00:00:00 UTC, cart ,x,NA,null,None,1e2,9223372036854775808,s,extra",
        "NA,purchase,4",
        'NA,"broken,5',
    ]
    write_files(tmp_path / EXPORT_FOLDER, {"a b+c.csv": "\r\n".join(lines)})
    *parsed_rows, unclosed_quote_row = collect_sorted_tuples(
        acquisition.read_event_files(spark, str(tmp_path))
    )
    assert parsed_rows == [
        (
            "a b+c.csv",
            2,
            timestamp_at(1),
            "view",
            1,
            2,
            "a.b",
            'say "hi", twice',
            Decimal("1.01"),
            3,
            "s",
        ),
        ("a b+c.csv", 4, None, " cart ", None, None, None, None, None, None, "s"),
        ("a b+c.csv", 5, None, "purchase", 4, None, None, None, None, None, None),
    ]
    assert unclosed_quote_row[:2] == ("a b+c.csv", 6)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    write_files(
        tmp_path / "files",
        dict.fromkeys(["a.csv", "b.csv"], "".join(f"{n}\n" for n in range(1, 1_001))),
    )
    lines = event_exports.read_lines(session, str(tmp_path / "files"))
    assert collect_sorted_tuples(lines) == [
        (name, n, str(n)) for name in ("a.csv", "b.csv") for n in range(1, 1_001)
    ]


def test_exports_round_trip_with_unsafe_file_names(spark, odd_shop, out, monkeypatch):
    monkeypatch.setattr(event_exports, "LINES_PER_VOLUME", 25)
    unsafe_name_rows = [
        {"file_name": name, "line_no": 2, "line": "NA,view"}
        for name in ("../up.csv", "", "..", "~41")
    ]
    lines = create_input_df(
        spark,
        "event_file_lines",
        read_table(odd_shop, "event_file_lines") + unsafe_name_rows,
    )
    event_exports.write_export_files(lines, out)
    assert count_row_values(event_exports.read_exports(spark, out)) == count_row_values(
        event_exports.parse_lines(lines).drop("line_no")
    )
    assert len(list(Path(out).glob("*/export=a.csv/part-*"))) == 3
    assert list(Path(out).parent.iterdir()) == [Path(out)]


def test_csv_export_writes_header_utc_timestamps_and_nulls_as_empty_fields(
    strained, make_shop, out
):
    first_shop = make_shop(ecommerce_events=[make_event(), make_event()])
    second_shop = make_shop(
        ecommerce_events=[
            make_event(event_time=timestamp_at(1.9), brand=None, user_session="a,b")
        ]
    )
    for data_dir in (first_shop, second_shop):
        acquisition.export_events_csv(strained, data_dir, out)
        simulate_new_run()
    assert strained.read.csv(out, header=True, recursiveFileLookup=True).count() == 1
    written_lines = read_csv_lines(f"{out}/ecommerce_events.csv")
    assert written_lines == [
        HEADER,
        '2024-12-02 00:00:01 UTC,view,1,10,home.audio,,10.00,1,"a,b"',
    ]


def test_table_is_readable_when_jobs_share_output_directory(spark, make_shop, out):
    shop = make_shop(ecommerce_events=[make_event(brand='two\n"lines"')])
    acquisition.export_events_csv(spark, shop, out)
    acquisition.flatten_census(spark, shop, out)
    assert column(InputReader(spark, out).events, "brand") == ['two\n"lines"']


def test_large_csv_is_read_in_splits_and_parsed_once(spark, tmp_path):
    session = spark.newSession()
    csv_path = tmp_path / "ecommerce_events.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    csv_path.write_text(
        "user_id,brand\n" + "".join(f'{user},"a, ""b"""\n' for user in range(1_000))
    )
    assert (
        csv_files.read_csv(session, str(csv_path), EVENT_SCHEMA).rdd.getNumPartitions()
        > 5
    )
    events = InputReader(session, str(tmp_path)).events
    assert collect_sorted_tuples(events, "user_id", "brand") == [
        (user, 'a, "b"') for user in range(1_000)
    ]
    assert all(name.endswith(".parquet") for name in events.inputFiles())
    session.conf.set(csv_files.MULTI_LINE, "true")
    assert (
        csv_files.read_csv(session, str(csv_path), EVENT_SCHEMA).rdd.getNumPartitions()
        == 1
    )


def test_csv_timestamps_default_to_utc(strained, tmp_path):
    timestamps = [
        "2024-12-02 00:00:01",
        "2024-12-02 00:00:01 UTC",
        "2024-12-02T02:00:01+02:00",
        "soon",
    ]
    (tmp_path / "ecommerce_events.csv").write_text(
        "user_id,event_time\n" + "".join(f"1,{ts}\n" for ts in timestamps)
    )
    assert column(InputReader(strained, str(tmp_path)).events, "event_time") == [
        None,
        timestamp_at(1),
        timestamp_at(1),
        timestamp_at(1),
    ]


def test_location_files_can_have_different_columns_and_column_order(spark, tmp_path):
    files = {
        "three.csv": "user_id,zip,pct_minority\n1,01234,0.5\n,,\n",
        "four.csv": "zip,median_income,user_id,pct_minority\n 501 ,42000,2,junk\n",
    }
    write_files(tmp_path / "user_location.csv", files)
    expected = [
        (None, None, None, None),
        (1, "01234", Decimal("0.5"), None),
        (2, " 501 ", None, 42_000),
    ]
    assert (
        collect_sorted_tuples(InputReader(spark, str(tmp_path)).locations) == expected
    )


def test_location_file_without_header_raises(spark, tmp_path):
    write_files(tmp_path / "user_location.csv", {"bare.csv": "1,01234,0.5\n"})
    with pytest.raises(Exception, match="no usable header"):
        InputReader(spark, str(tmp_path)).locations.collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ecommerce_events"):
        analysis.daily_volume(spark, str(tmp_path))


def test_census_values_are_mapped_by_header_and_failed_responses_are_reported(
    spark, make_shop, out
):
    body = json.dumps(
        [["zip code tabulation area", "B01003_001E"], ["00501", "-666"], ["90210"]]
    )
    response_cases = [(200, body), (200, body[:-1]), (503, body), (200, None)]
    responses = [
        {
            "response_id": response_id,
            "feed": "census",
            "fetched_at": timestamp_at(),
            "http_status": status,
            "body": text,
        }
        for response_id, (status, text) in enumerate(response_cases)
    ]
    areas = acquisition.flatten_census(spark, make_shop(api_responses=responses), out)
    assert collect_sorted_tuples(areas, "position", "zcta", "total_pop") == [
        (1, "00501", "-666"),
        (2, "90210", None),
    ]
    skipped = feeds.get_skipped_responses(
        create_input_df(spark, "api_responses", responses), "census"
    )
    assert collect_sorted_tuples(skipped, "response_id", "reason") == [
        (1, "unusable_body"),
        (2, "error_status"),
        (3, "unusable_body"),
    ]
    assert len(read_csv_lines(f"{out}/skipped_census.csv")) == 1 + 3


def test_acquisition_is_idempotent_and_feeds_downstream_jobs(spark, shop, out):
    runs = []
    for _ in range(2):
        counts = dict(
            collect_sorted_tuples(
                acquisition.acquisition_run(spark, shop, out, size=500)
            )
        )
        reader = InputReader(spark, out)
        runs.append(
            (
                counts,
                count_row_values(reader.events),
                count_row_values(reader.locations),
            )
        )
    assert runs[0] == runs[1]
    assert Store(spark, out).n_commits == 2
    assert count_row_values(reader.events, *EVENT_COLUMNS) <= count_row_values(
        acquisition.read_event_files(spark, shop), *EVENT_COLUMNS
    )
    assert column(reader.locations, "user_id") == column(
        analysis.distinct_users(spark, out), "user_id"
    )
    assert (
        collect_dicts(analysis.dataset_overview(spark, out))[0]["n_events"]
        == counts["ecommerce_events"]
        == 500
    )
