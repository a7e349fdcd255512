"""Generate a small e-commerce dataset of boundary values and validation rule violations.

All names, addresses and malformed strings are synthetic. Values are sampled from small pools to
produce duplicate keys and tied timestamps. One hot (user, session, product) key has about a third of the rows.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from fairfunnel.policy import AS_OF
from fairfunnel.schemas import EVENT_COLUMNS
from fairfunnel.sources.feeds import CENSUS_HEADERS
from tests.tables import timestamp_at, make_account_change, model, session

TICK = timedelta(microseconds=1)
LARGEST_ID = 2**63 - 1

USER_IDS = [*range(1, 9), 0, -LARGEST_ID - 1, LARGEST_ID]
PRODUCT_IDS = [*range(1, 6), -1, LARGEST_ID]
SESSIONS = [*map(session, range(1, 7)), session(1).upper(), session(2).upper()]
INVALID_SESSIONS = [
    None,
    "",
    " ",
    "Visit",
    "visit",
    f"{session(1)}\n",
    f" {session(2)}",
    session(3).replace("a", "g"),
]
EVENT_TYPES = [
    "view",
    "view",
    "view",
    "cart",
    "purchase",
    "purchase",
    "remove_from_cart",
]
INVALID_EVENT_TYPES = [None, "", "VIEW", " view", "purchase\n", "click"]
PRICES = [
    "0.01",
    "1.00",
    "1.01",
    "2.67",
    "2.68",
    "10.00",
    "10.00",
    "59.99",
    "60.00",
    "999.99",
]
EDGE_CASE_PRICES = [None, "0", "0", "-0.01", "-1", "9999999999.99", "-9999999999.99"]
CATEGORY_CODES = ["a.b", "a.b.c", "a.c", "b.a", "a.b.c.d.e", "a_1.b", "unmapped.x"]
INVALID_CATEGORY_CODES = [
    None,
    None,
    "",
    "a",
    "unmapped",
    "A.b",
    "a..b",
    "a.b.",
    "a.b\n",
    "a.b.c.d.e.f",
    "é.b",
    "a." * 900 + "a",
]
BRANDS = [
    "acme",
    "acme",
    "Acme",
    " acme ",
    None,
    None,
    "",
    "NA",
    '"hi", ""',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    "ｚ",
    "😀",
]
ZIPS = ["01234", "1234", " 01234 ", "01234-5678", "501", "90210", "90210-0001", "77777"]
INVALID_ZIPS = [
    None,
    "",
    "12",
    "123456",
    "1234-56",
    "902XX",
    "90210\n",
    "\t90210",
    "9\r",
    "user_id",
    "١٢٣٤٥",
]
STATES = ["ZZ", "ZY", "é😀", "Z", "ZZZ", None]
SHARES = [
    "0",
    "0.1",
    "0.3",
    "0.301",
    "0.5",
    "0.501",
    "0.6",
    "0.601",
    "0.9",
    "1.01",
    "1.011",
    "-0.01",
    "-0.009",
    None,
]
EMAILS = [
    "ada@example.org",
    "ADA@example.org",
    "bo@example.org",
    "cy@example.org",
    "bo@example.org\n",
    "x",
    "",
    None,
]
FEATURES = [
    "affinity",
    "item_price",
    "device",
    "latency_ms",
    "zip",
    "Zip",
    "zip_prefix",
    "lat",
    " city",
    "",
]
FEATURE_VALUES = [
    "1",
    "2.5",
    "-3",
    "0.25",
    "7",
    "40",
    None,
    "",
    "phone",
    "NaN",
    "1e400",
    " 1",
    "1" * 16,
    "2.",
    "5\n",
]
PAYLOADS = [
    *(
        json.dumps({"rows": rows})
        for rows in (
            1,
            20,
            -3,
            10**12 - 1,
            10**12,
            10**30,
            1.5,
            2.0,
            "7",
            None,
            True,
            [1],
        )
    ),
    *(
        None,
        "",
        "5",
        "null",
        '{"rows": 4',
        '{"rows": 4} x',
        "{'rows': 4}",
        '[{"rows": 4}]',
        '{"rows": 1e2}',
    ),
    *('{"a": {"rows": 4}}', '{"Rows": 4}', ' {"a": [1, {}], "rows": 6} '),
]
EXPORT_FIELDS = {
    "time": [
        *[
            "2024-12-02 00:00:00 UTC",
            "2024-02-29 23:59:59 UTC",
            "1969-12-31 23:59:59 UTC",
            '"2025-01-01 10:00:00 UTC"',
        ],
        *[
            "2023-02-29 00:00:00 UTC",
            "2024-12-02 25:00:00 UTC",
            "2024-12-02 00:00:00",
            "2024-12-2 0:00:00 UTC",
        ],
        *["NA", ""],
    ],
    "id": [
        "1",
        "-7",
        "007",
        '"8"',
        str(LARGEST_ID),
        str(LARGEST_ID + 1),
        "+1",
        " 1",
        "1.0",
        "1e3",
        "١",
        "null",
        "",
    ],
    "price": [
        "1",
        "1.005",
        "-1.005",
        "2.674",
        "9999999999.99",
        "9999999999.995",
        "1e2",
        "$5",
        '"1,000"',
        "nan",
        "",
    ],
    "text": [
        "view",
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        "back\\",
        "#tag",
        "žluť",
        "N/A",
        "None",
        "none",
        '""',
        "",
    ],
}


class _RandomDataGenerator(Random):
    def mostly(self, common_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def time(self) -> datetime:
        """Return a timestamp near a day, week or year boundary, or occasionally near ``AS_OF``, past it or at the epoch."""
        midnight = timestamp_at(days=self.choice([0, 0, 1, 7, 14, 28, 30]))
        near_midnight = midnight + timedelta(
            seconds=self.choice([-4, -2, -1, 0, 0, 0.5, 1, 2, 3, 5, 599, 600, 4000])
        )
        edge_cases = [
            AS_OF,
            AS_OF + timedelta(minutes=5),
            AS_OF + timedelta(days=400),
            datetime(1970, 1, 1, tzinfo=UTC),
        ]
        return (
            self.mostly([near_midnight], edge_cases) + self.mostly([0], [-1, 1]) * TICK
        )

    def arrival(self, event_time: datetime | None) -> datetime:
        delay = self.mostly(
            [timedelta(0)],
            [timedelta(minutes=10), timedelta(minutes=10) + TICK, timedelta(days=14)],
        )
        return (
            min(
                max(event_time or timestamp_at(), timestamp_at(-4)),
                timestamp_at(days=30),
            )
            + delay
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def visit(self) -> tuple:
        """Return a ``(user_id, session_id, product_id)`` tuple, skewed towards one hot key."""
        if self.random() < 0.3:
            return 1, session(1), 1
        user_id = self.mostly(USER_IDS, [None])
        session_id = session(abs(user_id or 0) % 9)
        return (
            user_id,
            self.mostly(
                [session_id, session_id, session_id.upper()],
                SESSIONS + INVALID_SESSIONS,
            ),
            self.choice(PRODUCT_IDS),
        )


def _generate_events(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(500):
        (user_id, session_id, product_id), event_time = rng.visit(), rng.mostly(
            [rng.time()], [None, rng.time()]
        )
        rows.append(
            {
                "event_time": event_time,
                "event_type": rng.mostly(EVENT_TYPES, INVALID_EVENT_TYPES),
                "product_id": rng.mostly([product_id], [None, product_id, 99]),
                "category_id": rng.choice([10, 11, 12, LARGEST_ID, None]),
                "category_code": rng.choice(CATEGORY_CODES + INVALID_CATEGORY_CODES),
                "brand": rng.choice(BRANDS),
                "price": rng.mostly(PRICES, EDGE_CASE_PRICES),
                "user_id": user_id,
                "user_session": session_id,
                "received_at": rng.arrival(event_time),
            }
        )
    near_duplicates = [
        row
        | {
            "user_id": rng.choice(USER_IDS),
            "received_at": rng.arrival(row["event_time"]),
        }
        for row in rows[:40]
    ]
    hot_key_rows = [
        rows[0]
        | {"event_time": timestamp_at(1), "received_at": rng.arrival(timestamp_at(1))}
        for _ in range(100)
    ]
    return rng.with_copies(
        [
            *rows,
            *near_duplicates,
            *hot_key_rows,
            {"received_at": timestamp_at()},
            {"received_at": timestamp_at()},
        ]
    )


def _generate_export_lines(rng: _RandomDataGenerator) -> list[dict]:
    def make_line() -> str:
        field_types = [
            "time",
            "text",
            "id",
            "id",
            "text",
            "text",
            "price",
            "id",
            "text",
            "text",
        ]
        fields = [
            rng.choice(EXPORT_FIELDS[field_type])
            for field_type in field_types[: rng.mostly([9], [1, 4, 10])]
        ]
        return rng.mostly([",".join(fields)], ["", "   ", ",,,,,,,,", header])

    header = ",".join(EVENT_COLUMNS)
    row_counts = {
        "a.csv": 60,
        "b c+%41.csv": 20,
        "_hidden": 10,
        "ü=1.csv": 10,
        "007": 5,
        "header_only.csv": 0,
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line": make_line() if line_no > 1 else header,
        }
        for file_name, n_rows in row_counts.items()
        for line_no in range(1, n_rows + 2)
    ]


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    def make_census_payload() -> list:
        header = rng.sample(list(CENSUS_HEADERS.values()), rng.mostly([7], [6]))
        column_pools = {
            "zip code tabulation area": [
                "01234",
                "01234",
                "00501",
                "90210",
                "77777",
                "1234",
                None,
            ],
            "B01003_001E": ["800", "800", "1000", "2147483647", "0"],
        }
        default_pools = ["1", "200", "200", "201", "900", "2147483647"], [
            None,
            "",
            "-666666666",
            "1.5",
            "2147483648",
            "x",
        ]
        rows = [
            [
                rng.choice(column_pools.get(name) or [rng.mostly(*default_pools)])
                for name in header
            ]
            for _ in range(9)
        ]
        return [header, *rows, rows[0][:2], []]

    def make_crosswalk_payload() -> dict:
        ratios = [0.5, 0.5, 1, 0, None]
        zip_county_pairs = [
            ("01234", "001"),
            ("01234", "002"),
            ("90210", "002"),
            ("00501", None),
            (None, "003"),
            ("1234", "004"),
        ]
        records = [
            {"zip": zip_code, "geoid": county, "res_ratio": rng.choice(ratios)}
            for zip_code, county in zip_county_pairs
        ]
        return {
            "data": {
                "results": [
                    *records,
                    {},
                    {"zip": "77777", "geoid": "005", "city": "", "state": "ZZ"},
                ]
            }
        }

    def make_complaints_payload() -> dict:
        def make_hit() -> dict:
            complaint = {
                "complaint_id": rng.choice(["1", "2", "3", "4", "", None]),
                "zip_code": rng.choice(ZIPS),
            }
            return {"_source": complaint | {"narrative": rng.choice(BRANDS)}}

        hits = [
            make_hit(),
            {},
            make_hit(),
            None,
            {"_source": None},
            {"_source": "x"},
            7,
            {"_source": {}},
            make_hit(),
        ]
        return {"hits": {"hits": hits}}

    rows = []
    for feed, make_payload in {
        "census": make_census_payload,
        "crosswalk": make_crosswalk_payload,
        "complaints": make_complaints_payload,
    }.items():
        valid_body = json.dumps(make_payload())
        invalid_bodies = [
            None,
            "",
            "<html>busy</html>",
            "{}",
            "null",
            valid_body[:-1],
            f"{valid_body} x",
            '{"data": {"results": []}}',
        ]
        responses = [
            *((200, json.dumps(make_payload())) for _ in range(6)),
            (503, valid_body),
            *((200, body) for body in invalid_bodies),
        ]
        for i, (status, body) in enumerate(responses):
            fetch_metadata = {
                "data_year": [2024, 2025, 2024, None][i % 4],
                "fetched_at": timestamp_at(rng.randrange(3)),
            }
            rows.append(
                {
                    "response_id": len(rows),
                    "feed": feed,
                    "http_status": status,
                    "body": body,
                }
                | fetch_metadata
            )
    return rows


def _generate_account_changes(rng: _RandomDataGenerator) -> list[dict]:
    def make_update(change_id: int) -> dict:
        changed_at = rng.time()
        return make_account_change(
            change_id,
            rng.choice([1] * 5 + USER_IDS[1:7] + USER_IDS[-2:]),
            changed_at,
            change_type=rng.mostly(
                ["signup", "update", "update"], ["Update", "ERASE_REQUEST"]
            ),
            received_at=rng.arrival(changed_at),
            email=rng.choice(EMAILS),
            zip=rng.mostly(ZIPS, INVALID_ZIPS),
        )

    request_specs = [
        *((user_id, "erase") for user_id in (2, 2, LARGEST_ID)),
        *((user_id, "access") for user_id in (1, 1, 2, 77)),
    ]
    requests = [
        make_account_change(-n, user_id, timestamp_at(n), change_type=f"{kind}_request")
        for n, (user_id, kind) in enumerate(request_specs, start=1)
    ]
    return rng.with_copies([*map(make_update, range(70)), *requests])


def _recommendations(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    while len(rows) < 200:
        user_id, session_id, product_id = rng.visit()
        shared_fields = {
            "model_version_id": rng.mostly([1, 2], [3, 99]),
            "rec_timestamp": rng.time(),
        }
        for rank in range(1, rng.choice([2, 3, 5])):
            item_fields = {
                "rec_id": len(rows),
                "product_id": rng.choice(
                    [product_id, product_id, rng.choice(PRODUCT_IDS)]
                ),
                "rank": rng.mostly([rank], [None, 0, 1, -1, 200, 201]),
                "score": rng.mostly(
                    [0.25, 0.5, 0.75],
                    [None, 0.0, 1.0, -2.0, float("inf"), float("nan")],
                ),
            }
            rows.append(
                {"user_id": user_id, "session_uuid": session_id}
                | shared_fields
                | item_fields
            )
    return rng.with_copies(rows)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def sample_rows(
        n_rows: int, id_column: str | None = None, **pools: list
    ) -> list[dict]:
        rows = (
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(n_rows)
        )
        return [
            row | ({id_column: row_id} if id_column else {})
            for row_id, row in enumerate(rows)
        ]

    timestamps = [rng.time() for _ in range(12)]
    location_pools = {
        "zip": ZIPS + INVALID_ZIPS,
        "pct_minority": SHARES,
        "median_income": [None, -1, 50_000, 2**31 - 1],
    }
    feature_pools = {
        "rec_id": [0] * 100 + [*range(220)],
        "feature_name": FEATURES,
        "feature_value": FEATURE_VALUES,
    }
    cohorts = [
        {"user_id": 1, "pct_minority": "0.9"},
        {"user_id": 2, "pct_minority": "0.1"},
        {},
    ]
    return {
        "ecommerce_events": _generate_events(rng),
        "event_file_lines": _generate_export_lines(rng),
        "user_location": rng.with_copies(
            cohorts
            + sample_rows(12, user_id=[*USER_IDS[3:], None, 55], **location_pools)
        ),
        "product_catalogue": sample_rows(
            5,
            "product_id",
            category_code=CATEGORY_CODES * 3 + INVALID_CATEGORY_CODES,
            category_id=[10, None],
            brand=BRANDS,
            base_price=PRICES + EDGE_CASE_PRICES,
            sku=["A", "a", "", None],
            brand_override=[None, None, "", "z"],
            free_tier=[True, False, None],
        ),
        "zip_reference": rng.with_copies(
            sample_rows(30, city=BRANDS, state_code=STATES, **location_pools)
        ),
        "api_responses": _generate_responses(rng),
        "account_changes": _generate_account_changes(rng),
        "recommendation_log": _recommendations(rng),
        "feature_log": rng.with_copies(
            sample_rows(600, "snapshot_id", **feature_pools)
        ),
        "model_versions": [
            model(1, timestamp_at(days=-7), timestamp_at(days=7)),
            model(2, timestamp_at() - TICK),
            model(3, timestamp_at(days=7), timestamp_at(days=14) + TICK),
            model(4, timestamp_at(5), timestamp_at(5)),
            model(5, timestamp_at(days=1), timestamp_at()),
            model(6, AS_OF) | {"version_string": "v1"},
        ],
        "consent_log": sample_rows(
            80,
            "consent_id",
            user_id=[1] * 4 + USER_IDS[1:],
            consent_type=["personalised_recs"] * 4
            + ["marketing", "Personalised_Recs", ""],
            granted=[True, False],
            ts=[*timestamps, AS_OF, AS_OF + TICK],
            source=["web", None],
        ),
        "audit_log": sample_rows(
            200,
            "event_id",
            actor=["svc_recommender", "SVC_RECOMMENDER", "auditor"],
            action=["READ_PII", "JOIN_DEMOGRAPHIC", "DEPLOY_MODEL"],
            object_type=["table", ""],
            object_id=["v1", "v2", "", None],
            payload=PAYLOADS,
            ts=timestamps,
        ),
    }
