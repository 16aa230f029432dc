"""Well-formed synthetic input tables with extreme data skew.

A third of each table's rows are duplicates of one row. In the remaining rows, half of the values
in each key column are a single hot key, and the rest are uniformly distributed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from tests.odd_tables import COLUMNS

NUM_ROWS = 6_000


def skewed_tables() -> dict[str, list[tuple]]:
    gen = _SkewedRowGenerator()
    return {
        "order_log": gen.lines(gen.order),
        "search_log": gen.lines(gen.search),
        "rating_json": gen.lines(gen.rating),
        "tag_lines": gen.lines(lambda: gen.words("#")),
        "text_lines": gen.lines(lambda: gen.words(" ")),
        "salary_lines": gen.lines(gen.person),
        "score_lines": [
            (*row, f"20230{gen.key(8) + 1}") for row in gen.lines(gen.score)
        ],
        "cell_store": gen.with_copies(gen.write),
        "cell_puts": gen.with_copies(gen.write),
        "cell_gets": [(i, *row) for i, row in enumerate(gen.with_copies(gen.request))],
        "cell_deletes": gen.with_copies(gen.marker),
        "cell_families": [("col1", 3), ("col2", 1)],
    }


class _SkewedRowGenerator(random.Random):
    def __init__(self):
        super().__init__(11)

    def key(self, cardinality: int) -> int:
        return self.choice([0, self.randrange(cardinality)])

    def time(self, days: int) -> datetime:
        return datetime(2023, 1, 1) + timedelta(minutes=10 * self.randrange(days * 144))

    def with_copies(self, make_row: Callable) -> list:
        rows = [make_row() for _ in range(NUM_ROWS * 2 // 3)] + [make_row()] * (
            NUM_ROWS // 3
        )
        self.shuffle(rows)
        return rows

    def lines(self, make_line: Callable[[], str]) -> list[tuple]:
        lines = self.with_copies(make_line)
        return [(i, f"{self.key(30)}.txt", line) for i, line in enumerate(lines)]

    def order(self) -> str:
        timestamp = self.time(120).isoformat(" ", "milliseconds")
        return f"u{self.key(500)}\t{timestamp}\ttitle\t{self.key(900)}.5\t2\tp{self.key(200)}"

    def search(self) -> str:
        timestamp_and_user = f"{self.time(9):%Y%m%d%H%M%S}\tu{self.key(500)}"
        return f"{timestamp_and_user}\tq{self.key(4000)}\t1\t1\thttp://s{self.key(4000)}.example/"

    def rating(self) -> str:
        timestamp = 1_600_000_000 + self.randrange(50_000_000)
        values = map(
            str, (self.key(2000), self.randint(1, 5), timestamp, self.key(300))
        )
        return json.dumps(dict(zip(("movie", "rate", "timeStamp", "uid"), values)))

    def words(self, separator: str) -> str:
        return f"w{self.key(3000)}{separator}w{self.key(3000)}"

    def person(self) -> str:
        return f"n{self.randrange(5000)}\t{20 + self.key(40)}\t{self.key(9000)}"

    def score(self) -> str:
        return f"s{self.key(4000)}\t0{self.key(5) + 1}\t{self.randrange(101)}"

    def write(self) -> tuple:
        cell_key = f"k{self.key(2000)}", *COLUMNS[self.key(len(COLUMNS))]
        return (
            *cell_key,
            self.randrange(10**9),
            self.randrange(2**62),
            b"%d" % self.key(99),
        )

    def request(self) -> tuple:
        return f"k{self.key(2000)}", None, None, 2

    def marker(self) -> tuple:
        *cell_key, ts, seq, _ = self.write()
        return (
            seq,
            self.choice(["version", "cell", "family", "row"]),
            *cell_key,
            ts // 2,
        )
