"""Brute-force reference implementations of jobs that are hard to express in SQL. Each returns the expected rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import count, groupby

from skyledger.schema import CSV_TABLES, NEW_ROW_IDS, TABLES, Field, Table
from tests.harness import Dataset

_WRITABLE_COLUMN_LIMITS = {
    "airports": {"name": 100, "city": 100, "country": 100},
    "passengers": {"first_name": 50, "last_name": 50, "email": 100},
    "tickets": {
        "flight_id": None,
        "passenger_id": None,
        "seat_number": 10,
        "price": 20,
    },
}


def _read_changes(data: Dataset) -> list[tuple]:
    return data.sql("SELECT DISTINCT * FROM row_changes ORDER BY change_seq")


def _has_valid_values(change: tuple) -> bool:
    values = [
        (getattr(change, column), limit)
        for column, limit in _WRITABLE_COLUMN_LIMITS[change.table_name].items()
        if limit
    ]
    return all(
        value is not None and len(str(value)) <= limit for value, limit in values
    )


def insert_passengers(data: Dataset) -> list[tuple]:
    ids = {row.id for row in data.table("passengers")}
    emails = {row.email for row in data.table("passengers")}
    outcomes = []
    for change in _read_changes(data):
        if (change.table_name, change.operation) != ("passengers", "INSERT"):
            continue
        if not _has_valid_values(change):
            status = "INVALID"
        elif change.passenger_id in ids:
            status = "DUPLICATE_ID"
        elif change.email in emails:
            status = "DUPLICATE_EMAIL"
        else:
            status = "INSERTED"
            emails.add(change.email)
            ids |= {change.passenger_id} - {None}
        outcomes.append((change, status))
    new_ids = count(max(ids, default=0) + 1)
    assigned_ids = {
        change: change.passenger_id or next(new_ids)
        for change, status in outcomes
        if status == "INSERTED"
    }
    return [
        (change.change_seq, change.email, status, assigned_ids.get(change))
        for change, status in outcomes
    ]


def replay_all_changes(
    data: Dataset,
) -> tuple[list[tuple], dict[str, dict[int, tuple]]]:
    """Replay the change feed and return each change's status and the final state of the three tables."""
    tables = {
        name: {row.id: tuple(row) for row in data.table(name)}
        for name in _WRITABLE_COLUMN_LIMITS
    }
    flights = data.table("flights")
    flight_ids = {None, *(flight.id for flight in flights)}
    used_airports = {
        airport
        for flight in flights
        for airport in (flight.departure_airport, flight.arrival_airport)
    }
    tickets_with_bags = {bag.ticket_id for bag in data.table("baggage")}

    def get_status(change: tuple, row_id: int | None) -> str:
        name = change.table_name
        operation = change.operation
        if row_id is None or operation not in ("INSERT", "UPDATE", "DELETE"):
            return "INVALID"
        if operation != "DELETE" and not _has_valid_values(change):
            return "INVALID"
        if (row_id in tables[name]) == (operation == "INSERT"):
            return "DUPLICATE" if operation == "INSERT" else "NO_ROW"
        if operation == "DELETE":
            ticket_holders = {ticket[2] for ticket in tables["tickets"].values()}
            referenced_ids = {
                "airports": used_airports,
                "passengers": ticket_holders,
                "tickets": tickets_with_bags,
            }[name]
            return "REFERENCED" if row_id in referenced_ids else "APPLIED"
        if name == "passengers" and any(
            row[3] == change.email and row[0] != row_id for row in tables[name].values()
        ):
            return "DUPLICATE"
        if name == "tickets":
            has_parents = change.flight_id in flight_ids and change.passenger_id in (
                None,
                *tables["passengers"],
            )
            return "APPLIED" if has_parents else "ORPHAN"
        return "APPLIED"

    outcomes = []
    for change in _read_changes(data):
        name = change.table_name
        row_id = getattr(change, f"{name[:-1]}_id") if name in tables else None
        status = get_status(change, row_id)
        outcomes.append((change.change_seq, name, change.operation, status))
        if status == "APPLIED" and change.operation == "DELETE":
            del tables[name][row_id]
        elif status == "APPLIED":
            tables[name][row_id] = (
                row_id,
                *(getattr(change, column) for column in _WRITABLE_COLUMN_LIMITS[name]),
            )
    return outcomes, tables


def apply_all_changes(data: Dataset) -> list[tuple]:
    return replay_all_changes(data)[0]


def rebook_oversold_tickets(data: Dataset) -> list[tuple]:
    flights = data.sql(
        "SELECT f.*, capacity FROM flights f JOIN planes p ON p.id = plane_id ORDER BY departure_time, f.id"
    )
    flights_by_id = {flight.id: flight for flight in flights}
    tickets_sold, oversold = Counter(), []
    for ticket in data.sql("FROM tickets ORDER BY id"):
        tickets_sold[ticket.flight_id] += 1
        flight = flights_by_id.get(ticket.flight_id)
        if flight and tickets_sold[flight.id] > flight.capacity:
            oversold.append(
                (
                    flight.departure_time or datetime.max,
                    ticket.id,
                    flight,
                    tickets_sold[flight.id],
                )
            )
    offers = []
    for departure, ticket_id, original_flight, sale_number in sorted(oversold):
        route = (original_flight.departure_airport, original_flight.arrival_airport)
        candidate_ids = (
            flight.id
            for flight in flights
            if None not in route
            and (flight.departure_airport, flight.arrival_airport) == route
            and (flight.departure_time or datetime.min) > departure
            and tickets_sold[flight.id] < flight.capacity
        )
        new_flight_id = next(candidate_ids, None)
        tickets_sold[new_flight_id] += 1
        offers.append((ticket_id, original_flight.id, sale_number, new_flight_id))
    return offers


def passenger_identity_groups(data: Dataset) -> list[tuple]:
    passengers = {
        row.id: [text.strip(" ").lower() for text in row[1:]]
        for row in data.table("passengers")
    }

    def is_match(left: list[str], right: list[str]) -> bool:
        local_parts = [passenger[2].split("@")[0] for passenger in (left, right)]
        return left[2] == right[2] != "" or (
            left[:2] == right[:2] and local_parts[0] == local_parts[1] != ""
        )

    rows = []
    for passenger_id in passengers:
        group = [passenger_id]
        for member in group:
            group += [
                other
                for other in passengers
                if other not in group
                and is_match(passengers[member], passengers[other])
            ]
        rows.append((passenger_id, min(group), len(group)))
    return rows


def get_flights_with_known_airports(data: Dataset) -> list[tuple]:
    airport_ids = {airport.id for airport in data.table("airports")}
    return [
        row
        for row in data.table("flights")
        if {row.departure_airport, row.arrival_airport} <= airport_ids
    ]


def fewest_legs(data: Dataset) -> list[tuple]:
    adjacency = defaultdict(set)
    for flight in get_flights_with_known_airports(data):
        adjacency[flight.departure_airport].add(flight.arrival_airport)
    distances = {}
    for airport in data.table("airports"):
        distance, queue = {airport.id: 0}, [airport.id]
        for current in queue:
            for neighbor in adjacency[current] - distance.keys():
                distance[neighbor] = distance[current] + 1
                queue.append(neighbor)
        distances[airport.id] = distance
    return [
        (
            origin,
            destination,
            legs,
            min(
                stop
                for stop in adjacency[origin]
                if distances[stop].get(destination) == legs - 1
            ),
        )
        for origin, distance in distances.items()
        for destination, legs in distance.items()
        if legs
    ]


def earliest_arrivals(data: Dataset) -> list[tuple]:
    scheduled = [
        flight
        for flight in get_flights_with_known_airports(data)
        if flight.departure_time and flight.arrival_time
    ]
    flights = [
        flight for flight in scheduled if flight.arrival_time > flight.departure_time
    ]
    departure_counts = Counter(flight.departure_airport for flight in flights)
    origin = min(
        departure_counts,
        key=lambda airport: (-departure_counts[airport], airport),
        default=None,
    )
    legs = {
        f: 1
        for f in flights
        if f.departure_airport == origin and f.departure_time >= datetime(2025, 7, 1)
    }
    queue = list(legs)
    for inbound in queue:
        min_departure = inbound.arrival_time + timedelta(minutes=45)
        for flight in flights:
            is_connection = (
                flight.departure_airport == inbound.arrival_airport
                and flight.departure_time >= min_departure
            )
            if is_connection and flight not in legs:
                legs[flight] = legs[inbound] + 1
                queue.append(flight)
    return [
        (
            origin,
            destination,
            *min(
                (flight.arrival_time, n)
                for flight, n in legs.items()
                if flight.arrival_airport == destination
            ),
        )
        for destination in {flight.arrival_airport for flight in legs} - {origin}
    ]


def _find_column_errors(table: Table, row: dict) -> list[str]:
    null_errors = [
        f"{field.name}:not_null"
        for field in table.value_fields
        if field.required and row[field.name] is None
    ]
    bounded_fields = [field for field in table.fields if field.max_length]
    return null_errors + [
        f"{field.name}:length"
        for field in bounded_fields
        if len(row[field.name] or "") > field.max_length
    ]


def _get_unique_values(table: Table, row: dict) -> set[tuple]:
    return {
        (table.name, field.name, row[field.name])
        for field in table.unique_fields
        if row[field.name] is not None
    }


def _check_and_register_keys(
    table: Table, row: dict, stored_keys: set, batch_keys: set
) -> list[str]:
    """Return the row's primary, unique and foreign key violations, and add its unique keys to `batch_keys`."""
    row_keys = _get_unique_values(table, row)
    duplicate_columns = [
        key[1] for key in row_keys if key in stored_keys or key in batch_keys
    ]
    batch_keys |= row_keys
    non_null_fks = [fk for fk in table.foreign_keys if row[fk.name] is not None]
    fk_errors = [
        f"{fk.name}:foreign_key"
        for fk in non_null_fks
        if (fk.parent, "id", row[fk.name]) not in stored_keys
    ]
    return [
        "id:primary_key" if name == "id" else f"{name}:unique"
        for name in duplicate_columns
    ] + fk_errors


def _get_stored_keys(data: Dataset) -> set[tuple]:
    return {
        key
        for name in TABLES
        for row in data.table(name)
        for key in _get_unique_values(TABLES[name], row._asdict())
    }


def _group_into_batches(
    rows: list[tuple], batch_col: str, table_col: str, table_names: list[str]
) -> list[tuple[Table, list[tuple]]]:
    def get_group_key(row: tuple) -> tuple:
        return getattr(row, batch_col), table_names.index(getattr(row, table_col))

    sorted_rows = sorted(
        (row for row in rows if getattr(row, table_col) in table_names),
        key=lambda row: (get_group_key(row), row[0]),
    )
    return [
        (TABLES[table_names[index]], list(batch))
        for (_, index), batch in groupby(sorted_rows, get_group_key)
    ]


def insert_rows(data: Dataset) -> list[tuple]:
    stored_keys, outcomes = _get_stored_keys(data), []
    for table, batch in _group_into_batches(
        data.table("new_rows"), "batch_no", "target_table", list(TABLES)
    ):
        rows, batch_keys = [
            row._asdict() | {"id": getattr(row, NEW_ROW_IDS[table.name])}
            for row in batch
        ], set()
        errors = [
            sorted(
                _find_column_errors(table, row)
                + _check_and_register_keys(table, row, stored_keys, batch_keys)
            )
            for row in rows
        ]
        new_ids = count(
            max(
                (
                    key[2]
                    for key in stored_keys | batch_keys
                    if key[:2] == (table.name, "id")
                ),
                default=0,
            )
            + 1
        )
        for row, row_errors in zip(rows, errors):
            row["id"] = next(new_ids) if row["id"] is None else row["id"]
            row_errors += ["id:range"] * (row["id"] >= 2**63)
        for row, row_errors in zip(rows, errors):
            operation_time = (
                row["operation_time"] or datetime(2025, 7, 1)
                if table.name == "audit_log"
                else None
            )
            result = (
                ("REFUSED", ",".join(row_errors), None, None)
                if any(errors)
                else ("INSERTED", "", row["id"], operation_time)
            )
            outcomes.append((row["row_seq"], row["batch_no"], table.name, *result))
            stored_keys |= set() if any(errors) else _get_unique_values(table, row)
    return outcomes


def _split_csv_records(content: str) -> list[str]:
    records = [""]
    for line in re.findall(r"[^\n]*\n|[^\n]+", content)[1:]:
        records[-1] += line
        if records[-1].count('"') % 2 == 0:
            records.append("")
    return [re.sub(r"\r?\n\Z", "", record) for record in records if record]


def _parse_field(field: Field, text: str):
    """Parse one CSV field into a typed value. Raise ValueError if the text is invalid for the field's type."""
    if not text:
        return None
    text = text[1:-1].replace('""', '"') if text[0] == '"' else text
    if field.type == "string":
        return text
    text = text.strip(" ")
    if field.type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        return datetime.fromisoformat(text)
    limit = {
        "int": 2**31,
        "bigint": 2**63,
        "decimal(5,2)": 10**3,
        "decimal(10,2)": 10**8,
    }.get(field.type)
    if (
        "int" in field.type
        and re.fullmatch("[+-]?[0-9]+", text)
        and -limit <= int(text) < limit
    ):
        return int(text)
    if "decimal" in field.type and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        value = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 3)
        )
        if abs(value) < limit:
            return value
    raise ValueError(text)


def _parse_record(table: Table, record: str) -> dict | None:
    """Parse a CSV record into a row, or return None if it is malformed or violates a column constraint."""
    raw_fields = re.findall(r'("(?:[^"]|"")*+"|[^",]*),', record + ",")
    try:
        row = {
            field.name: _parse_field(field, text)
            for field, text in zip(table.csv_fields, raw_fields, strict=True)
        }
    except ValueError:
        return None
    return (
        row
        if ",".join(raw_fields) == record
        and row["id"] is not None
        and not _find_column_errors(table, row)
        else None
    )


def csv_load(data: Dataset) -> list[tuple]:
    row_counts = {table.name: len(data.table(table.name)) for table in CSV_TABLES}
    stored_keys, outcomes = _get_stored_keys(data), []
    for table, files in _group_into_batches(
        data.table("csv_files"), "delivery_no", "table_name", list(row_counts)
    ):
        batch_keys, file_stats = set(), []
        for file in files:
            rows = [
                _parse_record(table, record)
                for record in _split_csv_records(file.content)
            ]
            invalid_positions = [
                pos
                for pos, row in enumerate(rows, 1)
                if not row
                or _check_and_register_keys(table, row, stored_keys, batch_keys)
            ]
            file_stats.append(
                (
                    *file[:3],
                    len(rows),
                    len(invalid_positions),
                    min(invalid_positions, default=None),
                )
            )
        is_batch_valid = not any(stats[4] for stats in file_stats)
        if is_batch_valid:
            stored_keys |= batch_keys
            row_counts[table.name] += sum(stats[3] for stats in file_stats)
        outcomes += [
            (*stats, "LOADED" if is_batch_valid else "REFUSED", row_counts[table.name])
            for stats in file_stats
        ]
    return outcomes


def export_and_reload(data: Dataset) -> list[tuple]:
    stored_keys, outcomes = set(), []
    for table in CSV_TABLES:
        rows, batch_keys, loaded_rows, reject_counts = (
            [row._asdict() for row in sorted(data.table(table.name))],
            set(),
            [],
            [0, 0, 0],
        )
        for row in rows:
            if _find_column_errors(table, row):
                reject_counts[0] += 1
            elif errors := _check_and_register_keys(
                table, row, stored_keys, batch_keys
            ):
                reject_counts[2 if "foreign_key" in errors[0] else 1] += 1
            else:
                loaded_rows.append(row)
                stored_keys |= _get_unique_values(table, row)
        values = [value for row in loaded_rows for value in row.values()]
        char_count = sum(len(value) for value in values if isinstance(value, str))
        decimal_sum = sum(value for value in values if isinstance(value, Decimal))
        totals = (
            len(loaded_rows),
            sum(row["id"] for row in loaded_rows),
            values.count(None),
            char_count,
            decimal_sum,
        )
        outcomes.append((table.name, len(rows), *reject_counts, *totals))
    return outcomes


def replay_requests(data: Dataset) -> list[tuple]:
    """Replay requests in order. Bookings get random seats, so those are read from the job's output tickets."""
    assigned_seats = {
        ticket.id: ticket.seat_number
        for ticket in data.published("replay_requests", "tickets")
    }
    capacities = dict(
        data.sql(
            "SELECT f.id, capacity FROM flights f LEFT JOIN planes p ON p.id = plane_id"
        )
    )
    passenger_ids, airline_ids = (
        {row.id for row in data.table(name)} for name in ("passengers", "airlines")
    )
    visible_flight_ids = {
        row.id
        for row in get_flights_with_known_airports(data)
        if row.airline_id in airline_ids and capacities[row.id] is not None
    }
    tickets_sold = Counter()
    occupied_seats = set()
    page_row_counts = Counter()
    outcomes = []

    def record_sale(flight_id: int | None, passenger_id: int | None, seat: str) -> None:
        tickets_sold[flight_id] += 1
        occupied_seats.add((flight_id, seat))
        page_row_counts[passenger_id] += flight_id in visible_flight_ids

    def get_status(
        request: tuple, flight_id: int | None, passenger_id: int | None
    ) -> str:
        if request.kind == "home":
            return "SHOWN"
        if request.kind == "book":
            return (
                "ISSUED"
                if flight_id in capacities and passenger_id in passenger_ids
                else "INVALID"
            )
        if (
            capacities.get(flight_id) is not None
            and tickets_sold[flight_id] >= capacities[flight_id]
        ):
            return "PLANE_FULL"
        if flight_id is not None and (flight_id, request.seat_number) in occupied_seats:
            return "SEAT_TAKEN"
        seat, price = request.seat_number, request.price
        has_valid_values = (
            None not in (seat, price)
            and len(seat) <= 10
            and abs(price) < Decimal("99999999.995")
        )
        has_valid_fks = (flight_id is None or flight_id in capacities) and (
            passenger_id is None or passenger_id in passenger_ids
        )
        return "ISSUED" if has_valid_values and has_valid_fks else "INVALID"

    tickets = data.table("tickets")
    for ticket in tickets:
        record_sale(*ticket[1:4])
    new_ids = count(max((ticket.id for ticket in tickets), default=0) + 1)
    for request in data.sql(
        "SELECT DISTINCT * FROM app_requests WHERE kind IN ('book', 'reserve', 'home') ORDER BY 1"
    ):
        flight_id, passenger_id = request.flight_id, request.passenger_id
        status = get_status(request, flight_id, passenger_id)
        ticket_id = next(new_ids) if status == "ISSUED" else None
        if status == "ISSUED":
            record_sale(
                flight_id,
                passenger_id,
                (
                    assigned_seats.get(ticket_id)
                    if request.kind == "book"
                    else request.seat_number
                ),
            )
        page_row_count = (
            page_row_counts[passenger_id] if passenger_id in passenger_ids else None
        )
        outcomes.append(
            (request.request_seq, request.kind, status, ticket_id, page_row_count)
        )
    return outcomes
