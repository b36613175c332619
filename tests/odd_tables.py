"""Generate small random feed and book tables that cover edge cases and malformed input.

All data is synthetic, including the deliberately corrupted text. Values are drawn from short
lists to force collisions, and about one in twelve is null. The data is skewed: one party, one
account and one document each appear in about a third of the lines.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.model import SCHEMAS
from tallyworks.sources.books import BOOK_FILES
from tallyworks.sources.feeds import FIELDS, GENERAL_LEDGER, feed_schema

LISTED_ACCOUNTS = [
    "",
    "4",
    "40",
    "400000",
    "440000",
    "451000",
    "550000",
    "570000",
    "100000",
]
LISTED_ACCOUNTS += [
    "6",
    "60",
    "604",
    "6040",
    "604000",
    "610000",
    "620000",
    "7",
    "700000",
    "743000",
]
ACCOUNTS = [*LISTED_ACCOUNTS, " 700000", "61", "70é😀", "69999X", "001000"]
LISTED_PARTIES = [
    "",
    "HOT",
    "a",
    "A",
    "a ",
    "é",
    "￿",
    "😀",
    *(f"P{n}" for n in range(40)),
]
PARTIES = [*LISTED_PARTIES[:14], "UNLISTED"]
JOURNALS = ["SAL", "PUR", "PU2", "BNK", ""]
TEXTS = [
    "",
    " padded ",
    'a "quote", too',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "Größe 😀",
]
PERIODS = [
    202111,
    202112,
    202113,
    202201,
    202207,
    202211,
    202401,
    202406,
    202407,
    202412,
    202507,
]
AMOUNTS = [
    "0",
    "0.05",
    "10",
    "10",
    "20",
    "30",
    "99.99",
    "100",
    "-20",
    "2500",
    "5000",
    "90000.01",
]
FILE_NAMES = ["north/a.csv", "north/b/c.csv", "loose.csv", "/"]
NAME_STEMS = [
    "Brasserie Nord",
    "Müller Söhne",
    "Seven Ch",
    "Eight Cha",
    "😀 Emoji Trade",
    "- . -",
]

YEARS = ["2019", "+02019", "2021", "2022", " 2022", "2023", "2024"]
VALID_INTEGERS = ["1", "2", "02", " 3 ", "+4", "0", "13", "-1", "2147483647"]
INVALID_INTEGERS = ["", " ", "7.0", "Q3", "2147483648", "٣", "1_0", "5\n", "\t5"]
VALID_NUMBERS = [
    "1",
    "-2.5",
    ".5",
    "7.",
    " +3.14 ",
    "0.005",
    "-0.005",
    "0.004",
    "1e2",
    "-1.5E-1",
    "0",
]
INVALID_NUMBERS = [
    "",
    "NaN",
    "12,50",
    "1 200",
    "1e13",
    "9999999999999.995",
    ".",
    "1e",
    "--1",
    "1d",
]
VALID_DATES = ["2022-01-05", "2022-1-5", "2024-02-29", "0001-01-01", "9999-12-31"]
INVALID_DATES = [
    "",
    "2023-02-29",
    "0000-01-01",
    "2022-01-05 00:00",
    " 2022-01-05",
    "2022",
    "22-1-5",
]


class EdgeCaseTableGenerator:
    """Generate the rows of each table from a single random seed."""

    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size
        self.document_ids = self.ids(size // 4)

    def ids(self, count: int) -> list[int]:
        """Return unique, unordered IDs with gaps, including negatives and values above 2^53."""
        extreme_ids = [-(2**62), 2**62, 2**62 + 1][:count]
        return (
            self.random.sample(range(-count, 3 * count), count - len(extreme_ids))
            + extreme_ids
        )

    def pick(self, values, hot_value=None, faulty=()):
        draw = self.random.random()
        if draw < 0.08:
            return self.random.choice([None, *faulty])
        return (
            hot_value
            if hot_value is not None and draw > 0.66
            else self.random.choice(values)
        )

    def day(self) -> date | None:
        start_dates = [
            date(2021, 12, 20),
            date(2024, 6, 10),
            date(2024, 9, 25),
            date(2024, 11, 28),
        ]
        return self.pick(
            [self.random.choice(start_dates) + timedelta(self.random.randrange(40))]
        )

    def name(self) -> str | None:
        chars = list(self.random.choice(NAME_STEMS))
        for _ in range(self.random.randrange(3)):
            index = self.random.randrange(len(chars))
            typo = self.random.choice(["", "x", "Ü", "."])
            chars[index : index + self.random.randrange(2)] = typo
        return self.pick(["".join(chars)])

    def journal(self):
        return [
            (id, self.pick(TEXTS), "buying" if id[:2] == "PU" else None)
            for id in JOURNALS[1:]
        ]

    def account(self):
        flags = [True, False]
        return [
            (id, self.pick(flags), None, self.pick(TEXTS), self.pick(TEXTS))
            for id in LISTED_ACCOUNTS
        ]

    def party(self):
        flags = [True, True, False]
        categories = ["GROUP", "SHOP", "shop ", ""]
        return [
            (id, self.name(), self.pick(flags), self.pick(flags), self.pick(categories))
            for id in LISTED_PARTIES
        ]

    def document(self):
        numbers = [*range(-2, 12), 65535, 65536, 65538, 2**31 - 1, -(2**31)]
        return [
            (id, self.pick(PERIODS), self.pick(JOURNALS), self.pick(numbers))
            + (self.day(), self.day(), self.pick(TEXTS))
            for id in self.document_ids
        ]

    def history(self):
        document_ids = [*self.document_ids, 10**9]
        amounts = [Decimal(text) for text in AMOUNTS]
        rows = []
        for id in self.ids(self.size):
            account_id = (
                self.pick(ACCOUNTS, "604000") if self.random.random() < 0.55 else None
            )
            debit_credit = [
                self.pick(amounts, Decimal(10)),
                self.pick([Decimal(0)], faulty=amounts),
            ]
            self.random.shuffle(debit_credit)
            rows.append(
                (
                    id,
                    self.pick(document_ids, document_ids[0]),
                    account_id,
                    self.pick(PARTIES, "HOT"),
                )
                + (self.pick(TEXTS), *debit_credit, self.pick([True, False]))
                + (self.pick([None, self.random.randrange(self.size // 30 + 1)]),)
            )
        return rows

    def feed(self, feed: str):
        field_choices = {
            "dbid": (JOURNALS,),
            "aid": (LISTED_ACCOUNTS,),
            "cid": (PARTIES[:-1], "HOT"),
            "aistitle": (["true", "True", "1", "TRUE", "0"],),
            "ccustype": (["C", "c", "C ", "S"],),
            "csuptype": (["S", "s", "C"],),
            "hyear": (YEARS, None, ["0", "2022.0"]),
            "hmonth": (VALID_INTEGERS, None, INVALID_INTEGERS),
            "hdbk": (JOURNALS, "SAL"),
            "hdocno": (
                [*VALID_INTEGERS, *map(str, range(self.size // 100))],
                "1",
                INVALID_INTEGERS,
            ),
            "hdocdate": (VALID_DATES, None, INVALID_DATES),
            "hid": (ACCOUNTS, "700000") if feed == GENERAL_LEDGER else (PARTIES, "HOT"),
            "hcussup": (PARTIES, ""),
            "hamount": (VALID_NUMBERS, None, INVALID_NUMBERS),
            "hstatus": (["T", "t", ""],),
            "hmatchno": (VALID_INTEGERS, "", INVALID_INTEGERS),
        }
        row_count = self.size // 2 if "hyear" in FIELDS[feed] else self.size // 15
        rows = []
        for pos in self.ids(row_count):
            fields = [
                self.pick(*field_choices.get(field, (TEXTS,))) for field in FIELDS[feed]
            ]
            rows.append(
                (
                    pos,
                    *(rows[-1][1:] if rows and self.random.random() < 0.1 else fields),
                )
            )
        return rows

    def csv_text(self) -> str:
        columns = [name.upper() for name in FIELDS[GENERAL_LEDGER]]
        columns += self.random.choice([[], ["EXTRA"], ["HID"], ['"HREM"', '"a,\nb"']])
        self.random.shuffle(columns)
        field_values = [*VALID_NUMBERS, "x", '"a,b"', '"say ""hi"""', '"two\r\nlines"']
        field_values += ['in"side', '"shut"tail"', "\\"]
        lines = [",".join(columns[self.random.random() < 0.15 :])]
        for _ in range(self.random.randrange(6)):
            field_count = self.random.choice(
                [0, 1, 5, len(columns), len(columns), len(columns) + 2]
            )
            lines.append(
                ",".join(
                    self.pick(field_values, "", ['"', " "]) or ""
                    for _ in range(field_count)
                )
            )
        text = self.random.choice(["\n", "\r\n", "\r"]).join(lines)
        return self.pick([text, text + "\n"], faulty=["\n" + text]) or ""

    def files(self):
        rows = []
        for id in self.ids(self.size // 20):
            file = self.random.choice(FILE_NAMES), self.csv_text()
            is_duplicate = rows and self.random.random() < 0.3
            rows.append(
                (id, *(self.random.choice(rows[:3])[1:] if is_duplicate else file))
            )
        return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1, size: int = 1500) -> str:
    """Write all feed and book tables with about ``size`` lines. Size 0 writes empty tables."""
    generator = EdgeCaseTableGenerator(seed, size)
    files_schema = pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "csv_text": pa.string()}
    )
    tables = {"feed_files": (files_schema, generator.files())}
    for table, name in BOOK_FILES.items():
        tables[name] = to_arrow_schema(SCHEMAS[table]), getattr(generator, table)()
    for feed in FIELDS:
        tables[feed] = to_arrow_schema(feed_schema(feed)), generator.feed(feed)
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows if size]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
