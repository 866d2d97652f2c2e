"""Generate a small random catalogue and its inputs, with a high proportion of edge cases.

All names, texts and responses are synthetic, and many are deliberately malformed.
Keys are drawn from small pools so that conflicts, duplicates and orphan rows are common.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from shelfspark.schema import TABLES

WORK_IDS = [f"BK{n}W" for n in range(1, 41)] + ["", "bk1w", "É1W", "W" * 21, "BK1W "]
AUTHOR_IDS = [f"BK{n}A" for n in range(1, 26)] + ["", "a|b", "A" * 21]
ISBNS = [f"{n * 7919 % 10**9:09d}{'0123456789X'[n % 11]}" for n in range(60)]
MALFORMED_ISBNS = [
    "000079190x",
    "0-00-079190-X",
    "123",
    "",
    "0000079191\n",
    "０００００７９１９１",
]
NAMES = "Orvaneth Quellmick|Ada Vale|ADA VALE|Bo  Reed |Éa Moss||Ōno 𝒵|C. Dune".split(
    "|"
)
TITLES = "Ash|ash| ASH  |Ash  Tree|ash tree|Élan||a\tb\\n\r\n|\\N|𝒵|ｚ".split("|")
DATES = [
    *["1987", "2000", "2000-01-01", "2000-01-02"],
    *["Mar 05, 1987", "MARCH 1987", "1987-3", "1987 12"],
    *[
        "1987 sep 3",
        "1987?",
        "c1987",
        "[undated]",
        "",
        "February 30, 1987",
        "Feb 29, 2000",
        "0000",
    ],
    *[
        "1900-02-29",
        "19870305",
        " 2011 May ",
        "Sept 1987",
        "1987-13",
        "1987-00",
        "0987",
        "1987\n",
    ],
    *["May  1987", "1987 5 3", "１９８７", "12345 1999", "1582-10-10", None, None],
]
FORMATS = [
    "paperback",
    "Paperback",
    " paperback",
    "Audio CD",
    "eBook",
    "E-book",
    "",
    "  ",
    None,
]
BIOS = [
    "Ada Vale writes.",
    "ada vale\r\nsails",
    "Someone else.",
    "\\N",
    "",
    " ",
    "\b\f\v\\",
    None,
]
AVERAGE_RATINGS = [
    "2.5",
    "1.005",
    "4",
    "3.125",
    "9.994",
    "-1.005",
    "0",
    "25e-1",
    "null",
]
COUNTS = ["0", "1", "5", "7", "-3", "2147483647", "null"]
INVALID_BODIES = [
    "{}",
    " { } ",
    "[]",
    '[{"a": 1}]',
    "null",
    "",
    None,
    "<html>",
    '{"a": 1} x',
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, edge_case, default, probability: float = 0.04):
        return edge_case if self.random.random() < probability else default

    def sized(self, texts: list, max_length: int):
        """Pick a text, or occasionally a string at, over or space-padded past the length limit."""
        edge_case = self.pick(
            ["𝒵" * max_length, "x" * (max_length + 1), "pad" + " " * max_length]
        )
        return self.rarely(edge_case, self.pick(texts), 0.06)

    def some(self, pool: list, fraction: float) -> list:
        return [item for item in pool if self.random.random() < fraction]

    def many(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def members(self, fraction: float = 0.96, **fields) -> dict:
        return {
            name: value
            for name, value in fields.items()
            if self.random.random() < fraction
        }

    def numbers(self, count: str, average: str) -> str:
        fields = self.members(
            0.85,
            **{
                count: self.rarely("2147483648", self.pick(COUNTS)),
                average: self.rarely(
                    "9.995", self.pick(AVERAGE_RATINGS[: self.pick([2, 9])])
                ),
            },
        )
        return (
            "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
        )

    def moment(self) -> datetime:
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            minutes=20 * self.random.randrange(12)
        )

    def shuffled_with_repeats(self, rows: list) -> list:
        rows = rows + self.some(rows, 0.1)
        self.random.shuffle(rows)
        return rows

    def catalog(self) -> dict[str, list[tuple]]:
        pick, sample = self.pick, self.some
        averages = [
            None,
            Decimal("2.50"),
            Decimal("4.10"),
            Decimal("0.00"),
            Decimal("-1.25"),
        ]
        links = {(pick(WORK_IDS), pick(AUTHOR_IDS)) for _ in range(55)}
        links |= {
            (wid, aid) for wid in WORK_IDS[:4] for aid in sample(AUTHOR_IDS[:3], 0.8)
        }
        bio_keys = sample(
            [
                (aid, source)
                for aid in AUTHOR_IDS
                for source in ("OpenLib", "Wikipedia")
            ],
            0.4,
        )
        isbns = ISBNS + MALFORMED_ISBNS
        return {
            "authors": [(aid, NAMES[0]) for aid in AUTHOR_IDS[:2]]
            + [(aid, pick(NAMES[1:])) for aid in sample(AUTHOR_IDS[2:], 0.6)],
            "works": [
                (wid, pick(TITLES), pick(DATES)) for wid in sample(WORK_IDS, 0.6)
            ],
            "work_authors": sorted(links),
            "bios": [
                (aid, 3 * n + 1, pick(BIOS), source)
                for n, (aid, source) in enumerate(bio_keys)
            ],
            "ratings": [
                (
                    2 * n + 1,
                    pick(WORK_IDS),
                    pick([None, 0, 5, 9, 2**31 - 1]),
                    pick(averages),
                )
                for n in range(45)
            ],
            "editions": [
                (isbn, pick(WORK_IDS), pick(DATES)) for isbn in sample(isbns, 0.6)
            ],
            "digital_editions": [(isbn, pick(FORMATS)) for isbn in sample(isbns, 0.3)],
            "physical_editions": [(isbn, pick(FORMATS)) for isbn in sample(isbns, 0.5)],
        }

    def body(self, feed: str, key: str) -> str:
        pick = self.pick
        rarely = self.rarely
        members = self.members
        many = self.many
        if feed == "ratings":
            return f'{{"summary": {rarely("null", self.numbers("count", "average"))}}}'

        def make_author_ref():
            malformed = pick([None, {}, {"author": None}, {"author": {}}])
            return rarely(
                malformed, {"author": {"key": f"/authors/{pick(AUTHOR_IDS)}"}}, 0.02
            )

        def make_edition():
            isbns = many(
                lambda: rarely(pick([*MALFORMED_ISBNS, None]), pick(ISBNS), 0.25), 3
            )
            date = self.sized(DATES, 50)
            book_format = self.sized(FORMATS, 30)
            fields = members(
                0.9, isbn_10=isbns, publish_date=date, physical_format=book_format
            )
            return rarely(None, fields)

        def make_page():
            text = pick(
                ["\u00a0\x1f Life.\u3000\n", "\u200bLife", " \n", "", None, "A life."]
            )
            return rarely(None, members(extract=text))

        document_key = rarely(
            pick([None, pick(WORK_IDS), f"/works/{pick(WORK_IDS[:5])}"]),
            f"/works/{key}",
            0.3,
        )
        bio = pick(
            [
                pick(BIOS),
                {"value": pick(BIOS)},
                pick([5, ["a"], {"value": 5}, {}, True]),
            ]
        )
        bodies = {
            "works": members(
                key=document_key,
                title=self.sized(TITLES, 255),
                first_publish_date=self.sized(DATES, 50),
                authors=many(make_author_ref, 3),
            ),
            "authors": members(name=self.sized(NAMES, 255), bio=bio),
            "editions": members(entries=many(make_edition, 4)),
            "search": {
                "query": {"search": many(lambda: members(title=pick(TITLES)), 3)}
            },
            "extracts": {
                "query": {
                    "pages": {
                        page_id: make_page() for page_id in self.some("9317", 0.6)
                    }
                }
            },
        }
        return json.dumps({"revision": 1, **bodies[feed]}, indent=pick([None, 1]))

    def responses(self) -> list[tuple]:
        keys_by_feed = {"authors": AUTHOR_IDS, "search": NAMES, "extracts": TITLES}
        keys_by_feed |= dict.fromkeys(["works", "ratings", "editions"], WORK_IDS)
        requests = [(feed, key) for feed, pool in keys_by_feed.items() for key in pool]
        requests = [
            request
            for request in requests
            for _ in range(self.pick([0, 1, 1, 2, 2, 3]))
        ]
        requests += [("ratings", "BK1W")] * 80
        self.random.shuffle(requests)
        rows = []
        for i, (feed, key) in enumerate(requests):
            body = self.body(feed, key)
            body = self.rarely(
                self.pick([*INVALID_BODIES, body[:-1], body + body]), body, 0.1
            )
            status = self.rarely(self.pick([404, 429, 500, None]), 200, 0.12)
            rows.append((3 * i, feed, key, self.moment(), status, body))
        return self.shuffled_with_repeats(rows)

    def edits(self, count: int, wids: list[str], isbns: list[str]) -> list[tuple]:
        pick, rarely = self.pick, self.rarely
        edit_types = 4 * [("insert", "editions"), ("update", "editions")] + 3 * [
            ("insert", "works")
        ]
        edit_types += [
            ("delete", table_name) for table_name in ("works", "authors", "editions")
        ]
        edit_types += [("insert", "ratings")]
        rows = []
        for i in range(count):
            op, table_name = rarely(
                pick([("update", "works"), ("merge", "editions")]), pick(edit_types)
            )
            key = pick({"authors": AUTHOR_IDS, "editions": isbns}.get(table_name, wids))
            date = self.sized(DATES, 50)
            if table_name == "ratings":
                payload = self.numbers("cnt", "avg_rating")
            elif table_name == "works":
                title = rarely(None, self.sized(TITLES, 255))
                fields = self.members(
                    0.9, title=title, first_publish_date=date, wid="?"
                )
                payload = json.dumps(fields)
            else:
                wid = rarely(None, pick(wids))
                payload = json.dumps(
                    self.members(0.75, wid=wid, publish_date=date, cnt=2**40)
                )
            payload = rarely(pick([payload[:-1], "[]", None, payload + "}"]), payload)
            payload = None if op == "delete" else payload
            rows.append(
                (5 * i - 40, self.moment(), op, table_name, rarely(None, key), payload)
            )
        return self.shuffled_with_repeats(rows)

    def dump_field(self, column: str) -> str:
        pick = self.pick
        ids = [
            *map(str, range(1, 25)),
            "+7",
            "007",
            "-0",
            "",
            "1.0",
            " 3",
            str(2**63),
            "٣",
        ]
        values_by_column = {
            "aid": [*AUTHOR_IDS[:12], "A" * 21, "pad" + " " * 20, "pad" + " " * 30],
            "wid": [*WORK_IDS[:12], "W" * 21, "\\BK1W"],
            "isbn10": [*ISBNS[:15], "000079190x", ISBNS[1] + "  ", "12345678901"],
            "bid": ids,
            "rid": ids,
            "cnt": ["0", "-3", "5", "7", "12", "2147483648", "1e2"],
            "avg_rating": [
                "2.50",
                "3",
                "1.005",
                "9.994",
                "+04.5",
                "-9.995",
                ".5",
                "5.",
                "NaN",
            ],
            "source": ["OpenLib", "Wikipedia", "Wikipedia   ", "Encyclopedia"],
        }
        texts = [
            "Ash",
            "",
            "a\\tb\\\\n\\r",
            "\\\\N",
            "\\q\\",
            "\\\\\\n",
            "x\\N",
            "\\𝒵",
            "x" * 31,
        ]
        return self.rarely("\\N", pick(values_by_column.get(column, texts)), 0.06)

    def dump(self) -> list[tuple]:
        rows = []
        for file_name in ("b.sql", "a.sql", "c d+.sql"):
            lines = ["BK1A\tbefore any block", "-- COPY public.works (wid) FROM stdin;"]
            for table_name in self.random.sample([*TABLES, "shelf_notes"], 9):
                columns = TABLES.get(table_name, TABLES["authors"]).columns
                lines.append(
                    f"COPY public.{table_name} ({', '.join(columns)}) FROM stdin;"
                )
                for _ in range(self.pick([0, 6, 12, 12])):
                    row = "\t".join(map(self.dump_field, columns))
                    malformed = self.pick(
                        ["", "-- note", row + "\t", "\t".join(["\\N"] * len(columns))]
                    )
                    lines.append(self.rarely(malformed, row, 0.15))
                lines += self.rarely([], ["\\.", "between\tblocks"], 0.2)
            lines += self.rarely([], ["\\."], 0.5)
            rows += [
                (file_name, line_number, line)
                for line_number, line in enumerate(lines, 1)
            ]
        self.random.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the eight catalogue tables and the four input tables."""
    generator = _MessyDataGenerator(seed)
    load_list = [
        (7 * n - 20, generator.pick([*WORK_IDS, None, "unknown"])) for n in range(90)
    ]
    return {
        **generator.catalog(),
        "load_list": generator.random.sample(load_list, len(load_list)),
        "responses": generator.responses(),
        "catalog_edits": generator.edits(260, WORK_IDS, ISBNS[:25] + MALFORMED_ISBNS),
        "dump_lines": generator.dump(),
    }


def generate_conflicting_edits(seed: int) -> list[tuple]:
    """Generate a long edit log over a few works and ISBNs so that edits conflict frequently."""
    return _MessyDataGenerator(seed).edits(
        1500, WORK_IDS[:4], [*ISBNS[:4], ISBNS[0], ISBNS[0], MALFORMED_ISBNS[0]]
    )
