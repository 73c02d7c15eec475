"""Small tables sampled from a few edge-case values to produce frequent ties, collisions and nulls.

All data is synthetic, including the intentionally malformed CSV, JSON and UTF-8.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daylake.plans.inputs import TABLES
from daylake.runtime import as_struct
from daylake.schemas import EVENT_FIELDS

DAYS = [date(2021, 12, 31), *(date(2022, 1, day) for day in (1, 2, 7, 8, 9, 12))]
BUCKETS = ["example-lake-prd", "example-lake-hlg", "..", "b/c"]
KEYS = [
    *(
        "a",
        "A",
        "a/b",
        "a/",
        "/a",
        "a//b",
        "../a",
        ".",
        "a.b",
        "a.b/c",
        "a%2Fb",
        "a+b",
        "a b ",
    ),
    *(
        "_SUCCESS",
        "d/.tmp",
        "x.gz",
        "{day}/é",
        "{day}/e\u0301",
        "line\nbreak",
        "ç" * 150 + ".csv",
    ),
    *(
        f"feed/{day}/x.csv"
        for day in (20220101, 20220105, 20220106, 20220230, 19990101)
    ),
    *(
        "feed/20220103/_SUCCESS",
        "/20220101/x",
        "/20220109/x",
        "f/e/20211230/x",
        "f/e/20220102/y",
    ),
]
URLS = [
    *(f"https://api.example/account{n % 3}/x?day={n}/{n}" for n in range(12)),
    *(
        "http://API.example",
        "https://",
        "HTTP://api.example/a",
        "ftp://api.example",
        " https://a",
    ),
]
TIMES = [
    *(
        "2022-01-07 02:59:59",
        "2022-01-07 03:00:00",
        "2018-01-15 02:30:00",
        "1970-01-01 00:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
        "2022-02-30 00:00:00",
        "2022-01-01 24:00:00",
    ),
    *(
        "2022-01-01 23:59:60",
        "2022-1-1 0:0:0",
        "2022-01-07T03:00:00",
        "2022-01-07 03:00:00\n",
    ),
    "2021-09-26 02:30:00",
]
RUN_DATES = ["08/01/2022", "8/1/2022", "9/1/2022", "1/1/1900"]
BAD_RUN_DATES = [
    "31/12/1899",
    "31/02/2022",
    "08/01/22",
    "08/01/2022\n",
    "٠٨/01/2022",
    "0/1/2022",
]
TABLE_TEMPLATES = ["lake://example-lake-{env}/t", "lake://b/t%2F}", "//b"]
STATES = [
    "PENDING",
    "RUNNING",
    "COMPLETED",
    "COMPLETED",
    "FAILED",
    "CANCELLED",
    "INTERRUPTED",
]
NAMES = ["shop", "Shop", "a/b", "ação", "x}", ""]

HEADER = ",".join(EVENT_FIELDS)
HEADERS = [
    *(HEADER, HEADER, HEADER.upper() + ",more", ",".join(reversed(EVENT_FIELDS))),
    *('"Event_ID", is_lat ,event_id,,"a,b"', "Quota used up", f"{HEADER},"),
]
CSV_FIELDS = [
    *(
        "true",
        "E1",
        "",
        " ",
        '""',
        '"a,b"',
        '"a""b"',
        'a"b',
        'a""b',
        ' "a"',
        "\\",
        '"\\"',
        "é",
    ),
    *("#c", "null", "\t", '""""', '" "'),
]
JSON_MEMBERS = {
    "invoice_id": ['"A"', '"B"', '"C"', '"a"', '""', "7", "null"],
    "Invoice_ID": ['"Z"'],
    "access_key": ["770000002021122900000027", "12", '"12"', "null"],
    "issued_at": ['"2022-01-07T01:00:00-03:00"', '"yesterday"'],
    "status": ['"paid"', '"void"', "true", "null"],
    "customer": [
        '{"id": "C1", "tier": "plus"}',
        '{"id": 5}',
        "{}",
        '"C1"',
        "[]",
        "null",
    ],
    "coupon": ["null", '"K\\u00e3"'],
    "discount": ["0", "0.5", "3", '"1.5"'],
    "total": [
        *("1.005", "-2.345", "10", "1e2", "1e9"),
        *('"1.005"', '"12.50"', '"12,50"', "[1]", "null"),
    ],
    "items": [
        *(
            '[{"sku": "P", "description": " d ", "qty": 1.5, "price": "2.5"}, {"qty": "2"}]',
            "[]",
        ),
        *(
            '[1, null, [2], {"sku": 9, "price": 0.005}]',
            '"[1]"',
            '{"sku": "P"}',
            "null",
        ),
    ],
    "data": ['[{"invoice_id": "W", "total": 1}, {}]', "[]", "[1]", '"[{}]"'],
    "a.b c": ["1", "false"],
    "data_atualizacao": ['"2000-01-01"'],
}
BROKEN_JSON = [
    *(
        "",
        " \n",
        "[]",
        "null",
        "5",
        '"text"',
        "<html>",
        '[{"a": 1}, 5]',
        '[{"a": 1}, null]',
    ),
    *(
        "[[{}]]",
        '[{"a": 1}, {"a":',
        "{'a': 1}",
        '{"a": {"b": 01}}',
        '{"a": 1}\n5',
        '{"a": 1}\n{',
    ),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each input table to Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(as_struct(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseRowGenerator:
    """Generates reproducible edge-case rows for every input table from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in TABLES}

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_values, *rare_values):
        return (
            self.pick(*common_values)
            if self.random.random() < 0.85
            else self.pick(None, *rare_values)
        )

    def some(self, max_count: int, factory) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(2**40, 2**40 + count), count)

    def instant(self) -> datetime:
        base_time = datetime(
            2022, 1, self.pick(1, 8, 9, 16, 17, 24), self.pick(0, 2, 3)
        )
        return base_time + timedelta(seconds=self.pick(0, 0, 0.25, 1.5, 3599.999999))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.sample(rows, len(rows) // 5)

    def csv_body(self) -> str:
        def make_line() -> str:
            fields = self.random.choices(CSV_FIELDS, k=self.pick(1, 9, 10, 10, 10, 11))
            return self.pick(*[",".join(fields)] * 6, header, "", " \t")

        header = self.pick(*HEADERS)
        newline = self.pick("\n", "\r\n", "\r")
        trailing_lines = ("", 'x,"open, ', f'x,"two{newline}{newline}lines",y', '"')
        prefix = self.pick(
            "", "", "\ufeff", f" {newline}", f"\ufeff{newline}", f"{newline}\ufeff"
        )
        lines = [
            header,
            *self.some(6, make_line),
            *self.some(1, lambda: self.pick(*trailing_lines)),
        ]
        return self.pick(*[prefix + newline.join(lines)] * 9, "", "\ufeff")

    def json_body(self) -> str:
        def make_record() -> str:
            keys = self.random.sample(list(JSON_MEMBERS), self.pick(0, 3, 8, 10))
            return (
                "{"
                + ", ".join(f'"{key}": {self.pick(*JSON_MEMBERS[key])}' for key in keys)
                + "}"
            )

        array = "[\n" + ",\n".join(self.some(4, make_record)) + "]"
        lines = "\n\n".join([make_record(), make_record(), *self.some(2, make_record)])
        return self.pick(
            array, array, array, f" {make_record()}\n", lines, self.pick(*BROKEN_JSON)
        )

    def app_events(self):
        def make_event() -> tuple:
            return (
                self.mostly(["true", "FALSE", " True ", "1", "", "true\t"]),
                self.mostly([f"E{n}" for n in range(40)], "", "e1"),
                self.mostly(TIMES, ""),
                self.mostly(["Buy", "buy", "é", "e\u0301"], "", " "),
                self.mostly(["{}", "a\r\nb", "\U0001f600", "\uffff", "-", "  "]),
                self.mostly(
                    [
                        "1",
                        "-0.5",
                        "999999999.99",
                        "1.234",
                        "1,5",
                        " 1",
                        "1\n",
                        "1e2",
                        "",
                    ]
                ),
                self.mostly(NAMES),
                self.mostly(["ios", "IOS", " ios"]),
                self.mostly(["0000", "d1", "d2", ""]),
                self.mostly([None, "c1"]),
                self.pick(*DAYS),
            )

        return self.with_repeats([make_event() for _ in range(200)])

    def event_files(self):
        return [
            (file_id, self.pick(*DAYS), self.instant(), self.csv_body())
            for file_id in self.ids(40)
        ]

    def invoice_files(self):
        return [
            (
                file_id,
                self.pick(*NAMES, "_s @+%"),
                self.pick(*DAYS),
                self.instant(),
                self.json_body(),
            )
            for file_id in self.ids(70)
        ]

    def extract_runs(self):
        return [
            (
                run_id,
                self.instant(),
                "feed",
                self.pick("json", "json", "csv", "csv", "JSON"),
                self.mostly(["dev", "prd"], "", "PRD"),
                self.mostly(RUN_DATES, *BAD_RUN_DATES),
                self.mostly(["{env}/{day}/x", "_{start}{other}.gz", *KEYS[:6]], ""),
                self.mostly(TABLE_TEMPLATES, "lake://", ""),
                self.mostly([*URLS[:12], "https://api.example/{start}/{end}"]),
            )
            for run_id in self.ids(150)
        ]

    def extract_requests(self):
        return [
            (
                request_id,
                self.instant(),
                *(self.mostly(values, "") for values in (BUCKETS, KEYS[:9], URLS)),
            )
            for request_id in self.ids(120)
        ]

    def api_responses(self):
        def make_body() -> bytes | None:
            texts = [
                self.csv_body(),
                self.json_body(),
                self.json_body(),
                "b'b'A\ntrue,b'Ab'L",
            ]
            return self.mostly(
                [text.encode() for text in texts], b"A\xff", b"\xed\xa0\x80", b""
            )

        return [
            (
                url,
                attempt,
                self.mostly([200, 200, 299, 429], 199, 300, 404, 500),
                attempt,
                make_body(),
            )
            for url in (*URLS, "https://api.example/2022-01-07/2022-01-08")
            for attempt in range(1, 7)
            if self.random.random() < 0.9
        ]

    def lake_objects(self):
        return [
            (
                key,
                bucket,
                self.instant(),
                self.pick(b"", b"ab", b"ba", b"\xff\x00", b"ab\n"),
            )
            for bucket in (*BUCKETS, "")
            for key in (*KEYS, "")
            if self.random.random() < 0.35
        ]

    def copy_requests(self):
        def make_location() -> tuple:
            return self.mostly(BUCKETS[1:3], ""), self.pick(*KEYS[:20])

        return [
            (request_id, self.instant(), *make_location(), *make_location())
            for request_id in self.ids(70)
        ]

    def manifests(self):
        body = """{
            "shop": ["old", "", "Csv"], "Shop": [1.5, null, "Mongo", 0], "a/b": ["J", "", "Mongo"],
            "ação": ["J", "", "mongo"], "x}": ["..", "", null], "": ["J", "", "Mongo"],
            "gone": ["J", "", "Csv"], "short": ["J"], "none": [null, "", "Mongo"], "odd": {"0": 1},
            "shop": [7, "", "Csv"]}"""
        return [("prd", body), ("dev", body)]

    def trusted_rules(self):
        return [
            ("7", "has_id", "Event_ID IS NOT NULL"),
            ("7", "may_track", "NOT (is_lat = 'true')\nOR event_value like '%_%'"),
            ("J", "in_time", "exported_at <= written_at + INTERVAL '1' DAY"),
            ("1.5", "unwritten", None),
            ("..", "cut_off", "event_id IN ("),
        ]

    def document_versions(self):
        def make_version(version_id: int) -> tuple:
            body = self.pick(None, "", "{}", '{"a": "é"}')
            document_key = (self.pick(*NAMES), self.pick(1, 2, 2**40))
            return (version_id, *document_key, self.instant(), self.instant(), body)

        return self.with_repeats(
            [make_version(version_id) for version_id in self.ids(80)]
        )

    def step_submissions(self):
        cli_args = [
            "--env",
            "prd",
            "PRD",
            "--data_atualizacao",
            "--arquivo_config",
            "--env_mongo",
        ]
        cli_args += ["a.py", "b.PY", ".py", None, *RUN_DATES, *BAD_RUN_DATES]
        suffixes = [
            "",
            "_08/01/2022",
            "_11/01/2022",
            "_16/01/2022",
            "_31/02/2022",
            "_01/01/1999",
        ]
        return [
            (
                step_id,
                self.random.randrange(40),
                self.pick(1, 2, 3),
                self.pick(
                    "7_shop_trusted", "J_short_trusted", "", "j\n", "j_01/01/2022"
                )
                + self.pick(*suffixes, "_08/01/2022\n"),
                self.pick("c", "C", ""),
                self.mostly(["CONTINUE", "CANCEL_AND_WAIT"]),
                self.mostly([self.some(12, lambda: self.pick(*cli_args))]),
                self.instant(),
            )
            for step_id in range(90)
        ]

    def step_polls(self):
        def make_poll(poll_id: int) -> tuple:
            details = self.mostly(
                ["Exit 12 at 3\nmore", " Exit 7 at 45 \r", "é ٣", "\tx", " \n1"]
            )
            timestamps = (self.mostly([self.instant()]), self.mostly([self.instant()]))
            state = self.mostly(STATES, "failed")
            return (
                poll_id,
                self.random.randrange(5, 100),
                self.instant(),
                state,
                *timestamps,
                details,
            )

        return self.with_repeats([make_poll(poll_id) for poll_id in self.ids(260)])
