"""Generate small edge-case tables: ties, boundary values, hot keys, duplicates and malformed data.

All IP addresses, email addresses, tokens and corrupted lines are synthetic test data.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logtally.domains import DOMAINS
from logtally.sources.tables import TABLES

HOT_ADDRESS = "192.0.2.10"
ADDRESSES = [
    *[f"10.{second}.{third}.7" for second in (0, 1, 200) for third in (0, 1, 255)],
    *[
        "255.255.255.255",
        "0.0.0.0",
        " 10.0.0.7",
        "10.0.0.7 ",
        "10.00.0.7",
        "10.0.0.256",
    ],
    *[
        "10.0.0.7:443",
        "10.0.0.7\n",
        "10.0.0.7, 10.0.1.7",
        "",
        "-",
        "unknown",
        "١٠.0.0.7",
        None,
    ],
    *[
        "2001:db8::1",
        "2001:0DB8:0000:0:0:0:0:1",
        "::",
        "::1",
        "a::",
        "1:2:3:4:5:6:7::",
        "1::2::3",
    ],
    *[
        "::2:3:4:5:6:7:8",
        "1::3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "[::1]",
        "::ffff:1.2.3.4",
        ":::",
    ],
]
SHOP_PAGES = [
    "/",
    "/product/1",
    "/product/22?ref=a",
    "/cart",
    "/checkout?a",
    "/checkout/done",
]
EDGE_CASE_URIS = [
    *[
        "",
        " ",
        "//",
        "?",
        "/a//b/",
        "/A/ b /",
        "a/b",
        "/a#x?y",
        "http://shop.example/a",
        "/a\n",
    ],
    *[
        "/İ/É",
        "/é",
        "/é",
        "/￿",
        "/🧺",
        "/product",
        "/product/",
        "/cart/",
        "/42/42",
        None,
    ],
    *["/0123456789ABCDEF/0123456789abcde", "/١٢", "/d" * 300, "/:id", "/ 7 ?x", "/K"],
    *[
        "/r?email=a&TOKEN=&Ip=1&ip&x=a@b.example&y=%40&@=1&&z==@",
        "/r?toKen=1",
        "/a@b?c?token=1",
    ],
    *[
        "/r?email=REDACTED",
        "/r?email=x",
        "/r?xemail=1&=@",
        "/product/{int}",
        "/r?a=\n@",
    ],
]
USER_AGENTS = [
    "Foo/1 (Tablet; Mobile)",
    "foo/2 MOBILE",
    " MyBOT ",
    "-",
    " ",
    "/x",
    "İ a",
    "unknown",
    None,
]
STATUSES = [200, 200, 200, 201, 302, 399, 400, 404, 500, 999, 0, None]
SIZES = [0, 1, -1, 65_535, 65_536, -65_537, 2**31 - 1, -(2**31), None]
TIERS = [
    "Normal",
    "Normal",
    "Premium",
    "premium ",
    "Guest",
    "",
    " ",
    "null",
    "PRÉMIUM",
    None,
]
AMOUNTS = [0.0, -0.0, 0.5, 20.0, 20.0, 1e12, -3.0, math.nan, math.inf, -math.inf, None]

_MICROSECOND = timedelta(microseconds=1)
_GAP_THRESHOLDS = [timedelta(minutes=minutes) for minutes in (1, 10, 30, 60)]
_TIME_STEPS = [timedelta(0)] * 4 + [timedelta(seconds=1)] * 6 + _GAP_THRESHOLDS * 2
_TIME_STEPS += [
    limit + sign * _MICROSECOND for limit in _GAP_THRESHOLDS for sign in (-1, 1)
]
_LANDING_DELAYS = [
    timedelta(hours=hours) for hours in (1, 1, 1, 1, 1, 2, 3, 4, 24, 25, 200, -3)
]
_START_TIMES = [
    *[datetime(2025, 3, day, 23, 30, tzinfo=UTC) for day in (2, 3, 9, 10, 16, 23, 30)],
    datetime(2025, 4, 27, tzinfo=UTC),
    datetime(1969, 12, 31, 23, tzinfo=UTC),
]
_EXTREME_TIMESTAMPS = [
    datetime(1, 1, 1, 12, tzinfo=UTC),
    datetime(9999, 12, 31, 12, tzinfo=UTC),
]

_CSV_TIMES = [
    *["2025-04-01 00:00:00", "2025-04-01T23:59:59.999Z", "2025-04-02 01:00:00.5-03:00"]
    * 3,
    *[
        "",
        "2025-02-30 00:00:00",
        "2025-04-01 24:00:00",
        " 2025-04-01 00:00:00",
        "1/4/2025",
        "2025",
    ],
]
_CSV_INTS = ["200", "404", "+7", "-1", '"500"'] * 5
_CSV_INTS += ["", "2147483648", "200.0", " 1", "1 ", "1.", "٢", "-"]
_CSV_DOUBLES = ["0", "1.5", "-.5", "3."] * 3 + ["", '"1,5"', "$3", "1d", " 2"]
_CSV_TEXTS = [
    "/",
    "/a",
    "Normal",
    " a ",
    "",
    '""',
    '"a,b"',
    r'"say \"a\", b"',
    "null",
    "é",
    "#",
    "a\\b",
]
_CSV_FIELDS = {"timestamp": _CSV_TIMES, "integer": _CSV_INTS, "double": _CSV_DOUBLES}
_FILE_NAMES = [
    *["raw/logs/a.csv", "raw/logs/b.csv", "raw/logs/c d+%20é.csv", "raw/logs/_e.csv"]
    * 3,
    *[
        "raw/logs/.csv",
        "raw/logs/f.CSV",
        "raw/logs/x=1/g.csv",
        "raw/logs/h/i.csv",
        "other/j.csv",
    ],
]


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Tables omitted from `rows` are empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write tables of random rows sampled from the edge-case values above."""
    rng = random.Random(seed)
    past_ts = datetime(2025, 1, 1, tzinfo=UTC)
    cidrs = [
        "10.0.0.0/8",
        "10.0.0.0/24",
        "10.0.0.9/24",
        "10.1.255.7/32",
        "128.0.0.0/1",
        None,
    ]
    cidrs += [
        "10.1.0.0/33",
        "10.01.0.0/16",
        "10.200.0.0/016",
        " 10.200.0.0/16",
        "0.0.0.0/0",
    ]
    return write_tables(
        data_dir,
        request_logs=_simulate_deliveries(rng, _generate_requests(rng), "request_ts"),
        ecommerce_logs=_simulate_deliveries(rng, _accesses(rng), "accessed_date"),
        **_generate_landing_tables(rng),
        stored_uri_metrics=[
            {
                "uri": "/",
                "total_accesses": 9,
                "avg_response_size": 1.0,
                "processed_at": past_ts,
            },
            {"uri": "/retired", "total_accesses": 5, "error_count": 1},
            {"uri": "/cart"},
        ],
        stored_membership_metrics=[
            {"membership": "Normal", "total_accesses": 9, "processed_at": past_ts},
            {"membership": "Retired"},
        ],
        subject_requests=[
            {
                "request_id": request_id,
                "ip": rng.choice([*ADDRESSES, *[HOT_ADDRESS, "203.0.113.1"] * 4]),
                "kind": rng.choice(
                    ["access", "access", "erase", "erase", "Erase", None]
                ),
                "received_at": past_ts,
            }
            for request_id in range(-10, 30)
        ],
        visitor_labels=[
            {
                "client_ip": rng.choice(ADDRESSES[:20]),
                "is_bot": rng.choice([True, False, None]),
            }
            for _ in range(30)
        ],
        ip_networks=[
            {"network_id": -index, "cidr": cidr, "provider": rng.choice(["p", None])}
            for index, cidr in enumerate(cidrs)
        ],
    )


def _generate_timestamps(
    rng: random.Random, count: int, steps: list[timedelta] = _TIME_STEPS
) -> list[datetime]:
    timestamps = [rng.choice(_START_TIMES)]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + rng.choice(steps))
    return timestamps


def _generate_requests(rng: random.Random) -> list[dict]:
    def make_request(ts: datetime | None, ip: str | None, **overrides: object) -> dict:
        return {
            "request_ts": ts,
            "client_ip": ip,
            "method": rng.choice(["GET", "GET", "get", "POST", None]),
            "uri": rng.choice(rng.choice([SHOP_PAGES, EDGE_CASE_URIS])),
            "status_code": rng.choice(STATUSES),
            "response_size_bytes": rng.choice([*SIZES, rng.randrange(300_000)]),
            "user_agent": rng.choice(USER_AGENTS),
        } | overrides

    rows = [make_request(None, rng.choice(ADDRESSES)) for _ in range(40)]
    rows += [
        make_request(ts, HOT_ADDRESS, uri="/", status_code=500)
        for ts in _EXTREME_TIMESTAMPS
    ]
    for _ in range(70):
        ip = HOT_ADDRESS if rng.random() < 1 / 3 else rng.choice(ADDRESSES)
        rows += [
            make_request(ts, ip)
            for ts in _generate_timestamps(rng, rng.randrange(1, 40))
        ]

    short_steps = [timedelta(seconds=seconds) for seconds in (0, 1, 2, 3, 6)]
    long_steps = [timedelta(minutes=minutes) for minutes in (0, 1, 1, 2)]
    for ip in rng.sample(ADDRESSES, 8):
        for ts in _generate_timestamps(rng, 60, short_steps):
            uri = f"/probe/{rng.randrange(14)}"
            rows.append(
                make_request(ts, ip, uri=uri, status_code=rng.choice([404] * 8 + [302]))
            )
        for ts in _generate_timestamps(rng, 40, long_steps):
            uri = rng.choice(["/login", "/login", "/login?next=/", "/login/"])
            status = rng.choice([401, 401, 403, 200])
            rows.append(
                make_request(ts, ip, method="POST", uri=uri, status_code=status)
            )

    # Two long chains of scanners, where each scanner shares one 404 URI with the next.
    for link in [*range(25), *range(30, 40)]:
        for scanner in (link, link + 1):
            rows.append(
                make_request(
                    None, f"198.51.100.{scanner}", uri=f"/x{link}", status_code=404
                )
            )
    # An error-free baseline day, then two consecutive error hours and a third after an empty hour.
    for hour in [*range(24), 24, 25, 27]:
        ts = datetime(2025, 5, 10, tzinfo=UTC) + timedelta(hours=hour)
        rows += [
            make_request(ts, None, status_code=200 if hour < 24 else 500)
            for _ in range(6)
        ]
    # A linear navigation path: each page is reachable only from the previous one.
    for depth, ts in enumerate(_generate_timestamps(rng, 19, [timedelta(minutes=30)])):
        rows.append(make_request(ts, "walker", uri="/" + "w" * depth, status_code=200))
    return rows


def _accesses(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(60):
        ip = HOT_ADDRESS if rng.random() < 1 / 3 else rng.choice(ADDRESSES)
        default_tier = rng.choice(TIERS)
        for ts in [
            *_generate_timestamps(rng, rng.randrange(1, 30)),
            rng.choice([None, *_EXTREME_TIMESTAMPS]),
        ]:
            rows.append(
                {
                    "accessed_date": ts,
                    "duration_secs": rng.choice([0, 30, -1, 2**31 - 1, None]),
                    "ip": ip,
                    "bytes": rng.choice([10, 10, -1, None]),
                    "accessed_from": rng.choice(["App", " App", "Browser 🧺", None]),
                    "age": rng.choice([0, 35, 120, 121, -3, -(2**31), None]),
                    "gender": rng.choice(["F", None]),
                    "country": rng.choice(["BR", "NA", None]),
                    "membership": (
                        default_tier if rng.random() < 0.8 else rng.choice(TIERS)
                    ),
                    "language": "pt",
                    "sales": rng.choice(AMOUNTS),
                    "returned": rng.choice(["Yes", "No", " no ", "maybe", None]),
                    "returned_amount": rng.choice(AMOUNTS),
                    "pay_method": rng.choice(["Card", None]),
                }
            )
    return rows


def _simulate_deliveries(
    rng: random.Random, rows: list[dict], ts_col: str
) -> list[dict]:
    """Add delivery metadata to the rows and inject duplicates within and across files."""

    def add_metadata(row: dict) -> dict:
        logged_at = (
            row[ts_col] if row[ts_col] and row[ts_col].year == 2025 else _START_TIMES[1]
        )
        hour = logged_at.replace(minute=0, second=0, microsecond=0)
        file_name = f"{hour:%d-%H}-{rng.choice('abé')}.csv"
        return row | {
            "source_file": file_name,
            "landed_at": hour + rng.choice(_LANDING_DELAYS),
        }

    delivered = [
        add_metadata(row) for row in rows + rng.choices(rows, k=len(rows) // 10)
    ]
    delivered += (
        rng.choices(delivered, k=len(rows) // 10) + [rng.choice(delivered)] * 200
    )
    rng.shuffle(delivered)
    return delivered


def _generate_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    deliveries = [
        (domain, rng.choice(_FILE_NAMES), _generate_file_lines(rng, domain))
        for domain in rng.choices(list(DOMAINS), k=60)
    ]
    # Exact duplicates of one file, plus near duplicates: reordered, longer or in another domain.
    base = ["header", "first", "", "second"]
    variants = [base, base, base, ["header", "second", "", "first"], [*base, ""]]
    deliveries += [("request", "raw/logs/again.csv", variant) for variant in variants]
    deliveries += [
        (domain, "raw/logs/again.csv", base) for domain in ("ecommerce", "other")
    ]

    files, lines = [], []
    for file_id, (domain, key, content) in enumerate(deliveries):
        line_numbers = sorted(rng.sample(range(1, 50_000), len(content)))
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in zip(line_numbers, content)
        ]
        landed_at = datetime(2025, 4, rng.randrange(1, 12), tzinfo=UTC)
        files.append(
            {
                "file_id": file_id,
                "log_domain": domain,
                "object_key": key,
                "landed_at": landed_at,
            }
        )
    rng.shuffle(lines)
    # Omit the first two files so that their lines become orphan records.
    return {"landing_files": files[2:], "landing_lines": lines}


def _generate_file_lines(rng: random.Random, domain: str) -> list[str]:
    header = DOMAINS[domain].header
    schema = DOMAINS[domain].schema
    columns = header.split(",")

    def generate_line() -> str:
        fields = [
            rng.choice(_CSV_FIELDS.get(f.dataType.typeName(), _CSV_TEXTS))
            for f in schema
        ]
        full_line = ",".join(fields)
        return rng.choice(
            [full_line] * 12
            + [full_line + ",", ",".join(fields[:4]), "", "  ", ",", header]
        )

    headers = [
        header,
        f" {header.upper()} ",
        ",".join(columns[::-1]),
        f"{header},",
        "junk, no header",
    ]
    headers += [",".join(columns[:3]), ",".join([columns[0], *columns[:-1]])]
    preamble = [*rng.choice([[], [], ["", " "]]), rng.choice(headers)]
    return rng.choice(
        [[], [" "], preamble]
        + [preamble + [generate_line() for _ in range(rng.randrange(40))]] * 12
    )
