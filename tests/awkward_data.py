"""Generate a small test database of edge cases: key collisions, ties and missing values.

All data is synthetic, including the names, the emails and the deliberately malformed CSV and JSON.
Values are sampled from small pools. The first value in a pool is chosen a third of the time to create a hot key.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from skyledger.schema import CSV_TABLES, NEW_ROW_IDS, TABLES, Field

UNKNOWN_ID = 999_999
NAMES = (
    "Alpha",
    "alpha",
    "Alpha ",
    "B\u00e9",
    "Be\u0301",
    'Say "hi"',
    "A, B",
    "",
    "NULL",
    "a\\b",
    "a\r\nb",
    "𠮷",
)
SEATS = (
    "1A",
    "1a",
    "1A ",
    "",
    "2A",
    "02A",
    "10A",
    "10B",
    "1000A",
    "3C\n",
    "ZZ9XQ",
    "TBA",
    "ÄÖ",
    "7F",
    "8F",
    "9F",
)
PRICES = tuple(
    map(
        Decimal,
        (
            "100.00",
            "100.01",
            "19.99",
            "20.00",
            "500.00",
            "500.05",
            "0.00",
            "-5.50",
            "99999999.99",
        ),
    )
)
WEIGHTS = tuple(map(Decimal, ("20.00", "30.00", "30.01", "0.00", "-1.25", "999.99")))
OPERATIONS = ("UPDATE", *["INSERT", "DELETE"] * 6, "INSERT", "update", "TRUNCATE")

# Timestamps near the jobs' cutoff dates and the start of European daylight saving time.
DAYS = (
    datetime(2025, 6, 30, 20),
    datetime(2025, 3, 29, 22),
    datetime(2025, 3, 31, 20),
    datetime(2025, 9, 30, 20),
)

EDGE_CASE_CSV_FIELDS = {
    "bigint": (
        "",
        '""',
        "x",
        "1.0",
        "+7",
        " 007 ",
        "\t7",
        "-3",
        "9223372036854775808",
        "٣",
        "1e3",
        "7\n",
    ),
    "int": ("", "2147483648", "-2147483648", " +12", "1 2"),
    "decimal": (
        "",
        "1.005",
        "-0.004",
        "999.995",
        "99999999.995",
        ".5",
        "5.",
        "1e2",
        " 12 ",
        "NaN",
    ),
    "string": (
        "",
        '""',
        "NULL",
        "x" * 101,
        "𠮷" * 10,
        '"a""b"',
        '"a,b"',
        '"a\r\nb"',
        "a\r\nb",
        'a"b',
        '"open',
        "a\\",
    ),
    "timestamp_ntz": (
        "",
        "2025-02-30 00:00:00",
        "2025-03-30 02:30:00.5",
        " 2025-01-01 00:00:00.000001 ",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01",
        "2025-01-01 00:00:00.1234567",
        "0000-01-01 00:00:00",
    ),
}
EDGE_CASE_ROW_IMAGES = (
    "",
    "null",
    "[1]",
    "{broken",
    '{"id": "3"}',
    '{"id": 3.5}',
    '{"name": "x"}',
    '{"id": 3} x',
    '{"id": 3}}',
)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table and feed."""
    return _EdgeCaseGenerator(seed).tables


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        row_counts = dict(
            airports=12,
            airlines=5,
            planes=6,
            flights=150,
            passengers=40,
            tickets=400,
            baggage=200,
        )
        self.ids = {
            name: self._new_ids(count)
            for name, count in {**row_counts, "discounts": 14, "audit_log": 300}.items()
        }
        self.tables: dict[str, list] = {}
        for name in TABLES:
            self.tables[name] = [self._row(name, row_id) for row_id in self.ids[name]]
        self.tables["app_requests"] = self._with_copies(
            [self._request(seq) for seq in self._new_ids(700)]
        )
        self.tables["row_changes"] = self._with_copies(
            [self._change(seq) for seq in self._new_ids(600)]
        )
        self.tables["csv_records"] = self._csv_records()
        for rows in self.tables.values():
            self.random.shuffle(rows)
        self.tables["csv_files"] = self._csv_files()
        self.tables["new_rows"] = self._new_rows()

    def _new_ids(self, count: int) -> list[int]:
        ids = sorted(self.random.sample(range(1, 2 * count), count))
        return [
            value + 2**32 * (index > 0.8 * count) for index, value in enumerate(ids)
        ]

    def _pick(self, pool: Sequence):
        return pool[0] if self.random.random() < 1 / 3 else self.random.choice(pool)

    def _mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.92 else self.random.choice(edge_cases)
        )

    def _key(self, parent: str) -> int | None:
        """Generate a foreign key value, leaving the parent table's highest ids unreferenced."""
        return self._mostly(
            self._pick(self.ids[parent][: len(self.ids[parent]) * 4 // 5]),
            None,
            UNKNOWN_ID,
        )

    def _time(self) -> datetime:
        jitter = timedelta(microseconds=self._mostly(0, 1, -1, 500_000))
        return (
            self._pick(DAYS)
            + timedelta(minutes=15 * self.random.randrange(self._pick((16, 32, 130))))
            + jitter
        )

    def _email(self) -> str:
        email = f"{self.random.choice('abcdefghijklmnop')}@{self.random.choice('xyz')}.example"
        return self.random.choice(
            (
                email,
                email,
                email.upper(),
                self._mostly(f" {email} ", "", "a", "@x.example"),
            )
        )

    def _row(self, table: str, row_id: int | None) -> tuple:
        return (row_id, *getattr(self, f"_{table}")())

    def _airports(self) -> tuple:
        return self.random.choice(NAMES + SEATS), self._pick(NAMES), "Nowhere"

    def _airlines(self) -> tuple:
        return (self._pick(NAMES),)

    def _planes(self) -> tuple:
        return (
            self._pick(NAMES),
            "Maker",
            self.random.choice((0, 2, 3, 4, 5, 200)),
            2000,
        )

    def _flights(self) -> tuple:
        departure = self._time()
        arrival = departure + timedelta(
            minutes=self._mostly(15 * self.random.randint(1, 6), 0, -30)
        )
        flight_number = self._mostly(
            f"FL-{self._pick(range(12))}", "fl-1", " FL-1", "", 'F"1,'
        )
        route = self._key("airports"), self._key("airports")
        times = self._mostly(departure, None), self._mostly(arrival, None)
        return self._key("planes"), flight_number, self._key("airlines"), *route, *times

    def _passengers(self) -> tuple:
        return self._pick(NAMES), self._pick(NAMES[:4]), self._email()

    def _tickets(self) -> tuple:
        return (
            self._key("flights"),
            self._key("passengers"),
            self._pick(SEATS),
            self._pick(PRICES),
        )

    def _baggage(self) -> tuple:
        return self._key("tickets"), self._pick(WEIGHTS)

    def _discounts(self) -> tuple:
        return self._key("planes"), Decimal(self.random.randint(1, 20))

    def _audit_log(self) -> tuple:
        table = self.random.choice(("airports", "passengers", "tickets"))
        source_row = self._mostly(
            self._pick(self.tables[table][:25]), self._row(table, UNKNOWN_ID)
        )
        operation = self._pick(OPERATIONS)
        before_image = None if operation == "INSERT" else self._image(table, source_row)
        after_image = None if operation == "DELETE" else self._image(table, source_row)
        return (
            self._mostly(table, "planes"),
            operation,
            self._mostly(self._time(), None),
            self._pick(NAMES),
            before_image,
            after_image,
        )

    def _image(self, table: str, source_row: tuple) -> str | None:
        row = self._pick(
            (self._row(table, self._mostly(source_row[0], 3)), *[source_row] * 9)
        )
        members = list(zip(TABLES[table].columns, row))
        members = self._mostly(
            members, members[:-1], [*members, ("note", "5")], [*members, ("note", 5)]
        )
        self.random.shuffle(members)

        def serialize_value(value) -> str:
            if isinstance(value, Decimal):
                return self.random.choice((str(value), f"{value}0", f"{value:e}"))
            return json.dumps(value, ensure_ascii=self.random.random() < 0.5)

        separator = self.random.choice((",", " ,\n"))
        text = (
            "{"
            + separator.join(
                f'"{key}": {serialize_value(value)}' for key, value in members
            )
            + "}"
        )
        return self._mostly(text, None, *EDGE_CASE_ROW_IMAGES)

    def _request(self, seq: int) -> dict:
        kind = self.random.choice(
            (
                "search",
                "search",
                "reserve",
                "reserve",
                "book",
                "book",
                "home",
                "email",
                "Book",
            )
        )
        request = {
            "request_seq": seq,
            "kind": kind,
            "passenger_id": self._key("passengers"),
        }
        request["requested_at"] = self._mostly(self._time(), None)
        if kind == "search":
            airport_names = [row[1] for row in self.tables["airports"]]
            request["flight_number"] = self.random.choice(
                (None, "", "FL-0", "FL-1", "FL-2", "fl-1", "x" * 3000)
            )
            for column in ("departure_name", "arrival_name"):
                request[column] = self._mostly(
                    self.random.choice(airport_names), None, "", "Nowhere"
                )
        elif kind == "email":
            request["email"] = self._mostly(self._email(), None)
        elif kind != "home":
            request["flight_id"] = self._key("flights")
        if kind == "reserve":
            request["seat_number"] = self._mostly(
                self._pick(SEATS), None, "x" * 11, "𠮷" * 10
            )
            request["price"] = self._mostly(
                self._pick(PRICES), None, Decimal("-1.005"), Decimal("99999999.995")
            )
        return request

    def _change(self, seq: int) -> dict:
        table = self.random.choice(
            ("airports", "passengers", "passengers", "tickets", "tickets")
        )
        ids = [
            UNKNOWN_ID,
            *self.ids[table][:3],
            *self.ids[table][-6:],
            *range(5000, 5012),
        ]
        row_id, *values = self._row(table, self._mostly(self._pick(ids), None))
        if table == "tickets" and self.random.random() < 0.5:
            values[1] = self.random.choice(
                (UNKNOWN_ID, 5000, 5001, *self.ids["passengers"][-3:])
            )
        corrupt_idx = self.random.randrange(len(values))
        values[corrupt_idx] = self._mostly(
            values[corrupt_idx],
            None,
            "x" * 101 if isinstance(values[corrupt_idx], str) else None,
        )
        return {
            "change_seq": seq,
            "changed_at": self._mostly(self._time(), None),
            "user_name": self._mostly(self._pick(NAMES), None),
            "table_name": self._mostly(table, table, table, "planes"),
            "operation": self._pick(OPERATIONS),
            f"{table[:-1]}_id": row_id,
            **dict(zip(TABLES[table].columns[1:], values)),
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + [self._pick(rows) for _ in range(len(rows) // 4)]

    def _csv_records(self) -> list[tuple]:
        """Generate five CSV deliveries. The first is clean, and files in later ones may contain invalid records."""
        records = [
            (6, "flights", 1, "a header and nothing else"),
            (6, "discounts", 2, "1,1,5"),
        ]
        for delivery in range(1, 6):
            for table in CSV_TABLES:
                inject_errors = (
                    delivery == 5 or delivery > 1 and self.random.random() < 0.25
                )
                lines = ["\ufeffID,whatever"]
                for index in range(60 if delivery == 5 else 8):
                    fields = [
                        self._csv_field(field, delivery, index, inject_errors)
                        for field in table.csv_fields
                    ]
                    line = ",".join(fields)
                    lines.append(
                        self._mostly(line, "", f"{line},", lines[-1], lines[0])
                        if inject_errors
                        else line
                    )
                records += [
                    (delivery, table.name, line_no, line)
                    for line_no, line in enumerate(lines, 1)
                ]
        return [
            (record_id, *record)
            for record_id, record in zip(self._new_ids(len(records)), records)
        ]

    def _csv_files(self) -> list[tuple]:
        """Generate two files per table and delivery. The last two deliveries reuse the ids of the previous two."""
        files = [
            (1, "discounts", "id\n1,1,5\n"),
            (1, "../_x", "id\n"),
            (1, "planes", ""),
            (7, "tickets", 'i"d'),
        ]
        files += [
            (7, "airlines", "id\n70001,a\r"),
            (8, "baggage", "id\n70001,,1\r"),
            (8, "airlines", "id\n7,a\n\n"),
        ]
        for delivery, id_block in enumerate((100, 101, 102, 101, 102), 1):
            for table in CSV_TABLES:
                for indices in (range(4), range(4, 8)):
                    inject_errors, line_sep = delivery in (
                        2,
                        3,
                    ) and self.random.random() < 0.3, self.random.choice(("\n", "\r\n"))
                    rows = [
                        [
                            self._csv_field(f, id_block, i, inject_errors, 100)
                            for f in table.csv_fields
                        ]
                        for i in indices
                    ]
                    lines = [self._pick(("id", '\ufeff"id')), *map(",".join, rows)]
                    files.append(
                        (
                            delivery,
                            table.name,
                            line_sep.join(lines) + self._pick(("", line_sep)),
                        )
                    )
        self.random.shuffle(files)
        return [
            (file_id, *file) for file_id, file in zip(self._new_ids(len(files)), files)
        ]

    def _new_rows(self) -> list[dict]:
        """Generate small batches with ids and foreign keys just above the stored ids, overlapping auto-assigned ids."""

        def sample_id_near_max(table: str, span: int) -> int:
            return self.ids[table][-1] + self.random.randrange(span)

        rows = [{"batch_no": 1, "target_table": "crews"}]
        rows += [
            {"batch_no": 9, "target_table": "airlines", "name": "", "airline_id": i}
            for i in (2**63 - 1, None)
        ]
        for batch_no in range(1, 7):
            for name, table in [*TABLES.items()] * 3:
                row = dict(zip(table.columns, self._row(name, None)))
                for fk in table.foreign_keys:
                    row[fk.name] = self._mostly(
                        sample_id_near_max(fk.parent, 2 * batch_no), None
                    )
                if name == "passengers":
                    row["email"] = self._mostly(
                        f"new{self.random.randrange(60)}@x.example", row["email"]
                    )
                corrupt_field = self.random.choice(table.value_fields)
                row[corrupt_field.name] = self._mostly(
                    row[corrupt_field.name],
                    None,
                    "x" * 101 if corrupt_field.type == "string" else None,
                )
                row[NEW_ROW_IDS[name]] = self.random.choice(
                    (row.pop("id"), sample_id_near_max(name, 8 * batch_no))
                )
                rows.append({"batch_no": batch_no, "target_table": name, **row})
        self.random.shuffle(rows)
        return [
            {"row_seq": seq, **row} for seq, row in zip(self._new_ids(len(rows)), rows)
        ]

    def _csv_field(
        self,
        field: Field,
        delivery: int,
        index: int,
        inject_errors: bool,
        first_delivery: int = 1,
    ) -> str:
        base_type = field.type.partition("(")[0]
        if inject_errors and self.random.random() < 0.15:
            return self.random.choice(EDGE_CASE_CSV_FIELDS[base_type])
        row_id = 100 * delivery + index
        if field.unique:
            row_id = self._mostly(row_id, 101, row_id - 1) if inject_errors else row_id
            return str(row_id) if field.name == "id" else f"p{row_id}@x.example"
        if field.parent:
            parent_id = 100 * self.random.choice(
                (first_delivery, delivery)
            ) + self.random.randrange(8)
            return self._mostly(str(parent_id), "")
        defaults = {
            "int": "180",
            "decimal": "12.345",
            "timestamp_ntz": str(self._time()),
        }
        return (
            defaults.get(base_type)
            or '"' + self.random.choice(NAMES).replace('"', '""') + '"'
        )
