"""Small synthetic input tables with edge-case rows and hot keys.

In each table, about a third of the rows share one key, and many others are exact duplicates.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from linemill.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import make_arrow_table

NUM_ROWS = 900

EDGE_CASE_TEXT = [
    "",
    " ",
    " padded ",
    "UPPER",
    "upper",
    'say "hi"',
    "it's",
    "a,b",
    "\\N",
    "back\\slash\\054",
    "100%+",
    "null",
    "true",
    "\ufeffmarked",
    "\ufeff\ufeff",
    "Éclair",
    "Éclair",
    "美瞳\U0001f600",
    "～",
    "line break",
]

EDGE_CASE_INTEGERS = [
    *(
        "",
        " 7",
        "7 ",
        "+7",
        "-7",
        "007",
        "-0",
        "7.0",
        "1e3",
        "x",
        "\\N",
        "+",
        "７",
        "7 ",
    ),
    *("2147483647", "-2147483648", "2147483648", "99999999999999999999"),
]

EDGE_CASE_PRICES = [
    "0",
    "-3.50",
    "+2.5",
    "1.005",
    "2.675",
    "-0.004",
    "007.10",
    "1.",
    ".5",
    "1e2",
    "NaN",
]

# The first two fall in the DST gap and overlap of the test time zone.
EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30:00.000",
    "2023-11-05 01:30:00.500",
    "2024-02-29 23:59:59.999",
    "1969-12-31 23:59:59.999",
    "1582-10-10 00:00:00.000",
    "9999-12-31 23:59:59.000",
    "2023-02-29 00:00:00.000",
    "2023-12-31 24:00:00.000",
    "2023-06-01 10:00:60.000",
    "0000-01-01 00:00:00.000",
    "2023-06-01 10:00:00.76",
    "2023-06-01 10:00:00",
    "2023-06-01T10:00:00.000",
    "2023-6-1 10:00:00.000",
    "",
]

EDGE_CASE_URLS = [
    "HTTP://Shop.Example:8080/a",
    "shop.example/a?next=http://other.example",
    "shop.example#top",
    "://",
    "http://Éx.example/",
    " http://spaced.example ",
]

EDGE_CASE_JSON = [
    "null",
    "[]",
    "{}",
    '"{\\"uid\\":\\"in a string\\"}"',
    '[{"movie":"1","rate":"5","timeStamp":"1","uid":"in a list"}]',
    '{"movie":"1","rate":"5","timeStamp":"1","uid":"cut off',
    '{"movie":"1","rate":"5","timeStamp":"1","uid":"then junk"} x',
    '{"movie":"1","rate":"5","timeStamp":"1","uid":"twice"}{"uid":"again"}',
    "{'movie':'1','rate':'5','timeStamp':'1','uid':'single quotes'}",
    '{"movie":"1","rate":"5","timeStamp":"1","uid":"raw\ttab"}',
    ' { "uid" : 12, "timeStamp" : 1500, "rate" : 4, "movie" : 2 } ',
    '{"movie":"1","rate":5.0,"timeStamp":"1","uid":true}',
    '{"movie":"1","rate":"5","timeStamp":"1","uid":null}',
    '{"Movie":"1","rate":"5","timestamp":"17","uid":"wrong case"}',
    '{"movie":"1","rate":"5","timeStamp":"1","uid":"two\\nlines\\r"}',
    '{"comment":"\\"rate\\":\\"1\\"","movie":"3","rate":"2","timeStamp":"9","uid":"a"}',
    '{"uid":"a","client":"not an object","tags":[]}',
    '{"uid":"a","client":{"os":null,"build":7},"tags":[null,"x"]}',
    '{"uid":"a","client":{"os":" \\u00e9 "},"tags":["null"]}',
    '{"uid":"true","client":{"uid":true},"t\\u0061gs":["",1,["x"]," Y ","Y","Y"]}',
    '{"uid":["a"],"tags":"no list","client":{"tags":["inner"]}}',
    '{"uid":"{}","tags":{"not":"a list"}}',
    '{"tags":["cut off"]',
]

# Boundary values for years 1 to 9999 (in seconds and milliseconds) and for 64-bit integers.
EDGE_CASE_EPOCHS = [
    0,
    -1,
    500,
    1678588200,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
]
EDGE_CASE_EPOCHS += [
    -62135596800000,
    -62135596800001,
    253402300799999,
    253402300800000,
    2**63 - 1,
    2**63,
]

EDGE_CASE_SCORES = ["\f", "\v", "\0a\t01\t7", "wide\t01\t7" + "\tx" * 21_000]

EDGE_CASE_VALUES = [
    b"",
    b"\xff",
    b"ab\xe4\xb8",
    b"\xed\xa0\x80",
    b"a\tb",
    b"a\nb",
    b" 3",
    b"+3",
    b"\\N",
]

COLUMNS = [("col1", "oid"), ("col1", "status"), ("col2", "proid"), ("col2", "qty")]
EDGE_CASE_COLUMNS = [
    ("col2", "note"),
    ("col2", "oid"),
    ("col1", ""),
    ("col1", "*"),
    ("col3", "oid"),
]


def write_tables(
    data_dir: Path, tables: dict[str, Iterable[Sequence]], **options
) -> Path:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, table_path(str(data_dir), name), **options)
    return data_dir


def odd_tables() -> dict[str, list[tuple]]:
    gen = _EdgeCaseRowGenerator()
    months = ["202301", "202306", "202401"]
    return {
        "order_log": gen.line_rows(gen.order),
        "search_log": gen.line_rows(gen.search),
        "rating_json": gen.line_rows(gen.rating, EDGE_CASE_JSON),
        "tag_lines": gen.line_rows(lambda: gen.words("#"), ["#", "##", "#a", "a##b##"]),
        "text_lines": gen.line_rows(lambda: gen.words(" "), ["  ", " a", "a  b  "]),
        "salary_lines": gen.line_rows(gen.person),
        "score_lines": [
            (*row, gen.choice(months))
            for row in gen.line_rows(gen.score, EDGE_CASE_SCORES)
        ],
        "cell_store": gen.writes(checked=True),
        "cell_puts": gen.writes(checked=False),
        "cell_gets": [gen.request(get_id) for get_id in range(NUM_ROWS // 3)],
        "cell_deletes": [gen.marker(seq) for seq in range(NUM_ROWS // 6)] * 2,
        "cell_families": [("col1", 3), ("col2", 1)],
    }


class _EdgeCaseRowGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def sometimes(self, edge_cases: Sequence, default):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def key(self, prefix: str, cardinality: int) -> str:
        is_hot_key = self.random() < 0.4
        return self.sometimes(
            EDGE_CASE_TEXT,
            f"{prefix}{0 if is_hot_key else self.randrange(cardinality)}",
        )

    def integer(self, low: int, high: int) -> str:
        return self.sometimes(EDGE_CASE_INTEGERS, str(self.randint(low, high)))

    def time(self, step: timedelta, num_steps: int) -> str:
        timestamp = datetime(2022, 11, 20) + step * self.randrange(num_steps)
        return self.sometimes(
            EDGE_CASE_TIMESTAMPS, timestamp.isoformat(" ", "milliseconds")
        )

    def record(self, *fields: str) -> str:
        with_missing_fields = [fields[:-1], fields[:2], (*fields[:-1], "")]
        with_extra_fields = [(*fields, "more"), (*fields, "", "")]
        return "\t".join(
            self.sometimes(with_missing_fields + with_extra_fields, fields)
        )

    def line_rows(self, make_line, extra_lines: Sequence[str] = ()) -> list[tuple]:
        lines = [make_line() for _ in range(NUM_ROWS)]
        lines += [None, "", " ", "\t", "\t\t\t\t\t", *extra_lines, *lines[:3] * 50]
        bom_line = "\ufeff" + lines[0]
        self.shuffle(lines)
        files = ["big.txt"] * 4 + [
            "a b+%41.txt",
            "_hidden",
            "sub/é.txt",
            "BIG.txt",
            "007",
            "",
        ]
        files += ["n" * 250, "n" * 250 + "é" * 3_000]
        # Start every file, and the table, with U+FEFF, which a reader would interpret as a BOM.
        file_lines = [(file, bom_line) for file in files] + [
            (self.choice(files), line) for line in lines
        ]
        return [(3 * i - 5, *row) for i, row in enumerate(file_lines)]

    def order(self) -> str:
        price = self.sometimes(
            EDGE_CASE_PRICES, self.choice(["9.9", "19.8", "25", "0.1", "59.8"])
        )
        timestamp = self.time(timedelta(days=11, hours=5), 45)
        title = self.key("title", 5)
        product = self.key("p", 14)
        return self.record(
            self.key("u", 12), timestamp, title, price, self.integer(0, 4), product
        )

    def search(self) -> str:
        timestamp = self.time(
            self.choice([timedelta(seconds=1800), timedelta(seconds=1801)]), 300
        )
        compact_ts = "".join(char for char in timestamp[:19] if char.isdigit())
        url = self.sometimes(
            EDGE_CASE_URLS, f"https://{self.key('site', 400)}.example/"
        )
        int_fields = self.integer(1, 3), self.integer(1, 2)
        return self.record(
            compact_ts, self.key("u", 6), self.key("Query", 300), *int_fields, url
        )

    def rating(self) -> str:
        timestamp = self.sometimes(
            EDGE_CASE_EPOCHS, 1_600_000_000 + 20_000_000 * self.randrange(4)
        )
        movie = self.sometimes(EDGE_CASE_INTEGERS, self.key("", 25))
        values = movie, self.integer(1, 5), str(timestamp), self.key("u", 30)
        rating = dict(zip(("movie", "rate", "timeStamp", "uid"), values))
        return json.dumps(
            rating, separators=(",", ":"), ensure_ascii=self.random() < 0.5
        )

    def words(self, separator: str) -> str:
        special_words = ["Dear", "Bear", "River", "Car", "car", "a\tb"]
        count = self.randrange(9)
        return separator.join(
            self.sometimes(special_words, self.key("w", 80)) for _ in range(count)
        )

    def person(self) -> str:
        return self.record(
            self.key("name", 9), self.integer(20, 22), self.integer(1, 120)
        )

    def score(self) -> str:
        course = self.sometimes(
            ["1", "", "\\N", "08"], self.choice(["01", "01", "02", "03"])
        )
        return self.record(self.key("00", 150), course, self.integer(0, 100))

    def row_key(self) -> str:
        return self.sometimes(["d", "mk", "MK", "w", "zz"], self.key("mk-", 40))

    def writes(self, checked: bool) -> list[tuple]:
        rows = []
        for seq in range(-5, NUM_ROWS):
            column = self.sometimes(EDGE_CASE_COLUMNS, self.choice(COLUMNS))
            ts = self.sometimes(
                [-(2**63), 0], 1_711_929_600_000 + self.randint(-60, 60)
            )
            value = self.sometimes(
                EDGE_CASE_VALUES, self.choice([b"p0", b"p1", b"p99", b"2", b"5"])
            )
            row = [self.row_key(), *column, ts, seq, value]
            if not checked and self.random() < 0.1:
                row[self.choice([0, 1, 2, 3, 5])] = None
            rows.append(tuple(row))
        rows += rows[:3] * 50
        self.shuffle(rows)
        return rows

    def request(self, get_id: int) -> tuple:
        family, qualifier = self.sometimes(EDGE_CASE_COLUMNS, self.choice(COLUMNS))
        row_key = self.sometimes([None, "unknown"], self.row_key())
        column_filter = self.choice([None, family]), self.choice([None, qualifier])
        return get_id, row_key, *column_filter, self.choice([None, -1, 0, 1, 2, 9])

    def marker(self, seq: int) -> tuple:
        valid_kind = self.choice(["version", "cell", "family", "row"])
        kind = self.sometimes(["ROW", "", "column"], valid_kind)
        ts = 1_711_929_600_000 + self.randint(-70, 60 if kind == "version" else -10)
        column = self.sometimes(EDGE_CASE_COLUMNS, self.choice(COLUMNS))
        fields = [kind, self.row_key(), *column, self.sometimes([-(2**63), 0], ts)]
        return seq, *(self.sometimes([None], field) for field in fields)
