"""Schemas and constraints for the nine stored tables, and schemas for their raw input feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. `parent` is the table referenced by a foreign key."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A stored table definition. `csv_first` is the first column in its CSV layout."""

    name: str
    fields: tuple[Field, ...]
    csv_first: str = "id"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def value_fields(self) -> list[Field]:
        """All fields except the primary key."""
        return [field for field in self.fields if field.name != "id"]

    @property
    def csv_fields(self) -> list[Field]:
        return sorted(self.fields, key=lambda field: field.name != self.csv_first)

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _define_table(name: str, *fields: Field, csv_first: str = "id") -> Table:
    return Table(
        name, (Field("id", "bigint", required=True, unique=True), *fields), csv_first
    )


def _string_field(
    name: str, max_length: int, *, required: bool = True, unique: bool = False
) -> Field:
    return Field(name, "string", required, max_length, unique)


def _foreign_key(name: str, parent: str) -> Field:
    return Field(name, "bigint", parent=parent)


AIRPORTS = _define_table(
    "airports",
    _string_field("name", 100),
    _string_field("city", 100),
    _string_field("country", 100),
)
AIRLINES = _define_table("airlines", _string_field("name", 100))
PLANES = _define_table(
    "planes",
    _string_field("model", 100),
    _string_field("manufacturer", 100),
    Field("capacity", "int", required=True),
    Field("range_km", "int", required=True),
)
FLIGHTS = _define_table(
    "flights",
    _foreign_key("plane_id", "planes"),
    _string_field("flight_number", 20),
    _foreign_key("airline_id", "airlines"),
    _foreign_key("departure_airport", "airports"),
    _foreign_key("arrival_airport", "airports"),
    Field("departure_time", "timestamp_ntz"),
    Field("arrival_time", "timestamp_ntz"),
    csv_first="plane_id",
)
PASSENGERS = _define_table(
    "passengers",
    _string_field("first_name", 50),
    _string_field("last_name", 50),
    _string_field("email", 100, unique=True),
)
TICKETS = _define_table(
    "tickets",
    _foreign_key("flight_id", "flights"),
    _foreign_key("passenger_id", "passengers"),
    _string_field("seat_number", 10),
    Field("price", "decimal(10,2)", required=True),
)
BAGGAGE = _define_table(
    "baggage",
    _foreign_key("ticket_id", "tickets"),
    Field("weight", "decimal(5,2)", required=True),
)
DISCOUNTS = _define_table(
    "discounts",
    _foreign_key("plane_id", "planes"),
    Field("discount", "decimal(5,2)", required=True),
)
AUDIT_LOG = _define_table(
    "audit_log",
    _string_field("table_name", 100),
    _string_field("operation", 10),
    Field("operation_time", "timestamp_ntz", default="localtimestamp()"),
    _string_field("user_name", 100, required=False),
    Field("old_values", "string"),
    Field("new_values", "string"),
)

# In dependency order: parent tables precede the tables that reference them.
CSV_TABLES = (AIRPORTS, AIRLINES, PLANES, FLIGHTS, PASSENGERS, TICKETS, BAGGAGE)
TABLES = {table.name: table for table in (*CSV_TABLES, DISCOUNTS, AUDIT_LOG)}

# The column of the `new_rows` feed that holds each table's primary key.
NEW_ROW_IDS = {
    "airports": "airport_id",
    "airlines": "airline_id",
    "planes": "plane_id",
    "flights": "flight_id",
    "passengers": "passenger_id",
    "tickets": "ticket_id",
    "baggage": "baggage_id",
    "discounts": "discount_id",
    "audit_log": "audit_id",
}

FEEDS = {
    "app_requests": (
        "request_seq bigint, requested_at timestamp_ntz, kind string, passenger_id bigint, flight_id bigint, "
        "seat_number string, price decimal(14,3), flight_number string, departure_name string, "
        "arrival_name string, email string"
    ),
    "row_changes": (
        "change_seq bigint, changed_at timestamp_ntz, user_name string, table_name string, operation string, "
        "airport_id bigint, name string, city string, country string, "
        "passenger_id bigint, first_name string, last_name string, email string, "
        "ticket_id bigint, flight_id bigint, seat_number string, price decimal(10,2)"
    ),
    "csv_records": "record_id bigint, delivery_id bigint, table_name string, line_no int, raw_text string",
    "csv_files": "file_id bigint, delivery_no int, table_name string, content string",
    "new_rows": (
        f"row_seq bigint, batch_no int, target_table string, {' bigint, '.join(NEW_ROW_IDS.values())} bigint, "
        "name string, city string, country string, model string, manufacturer string, capacity int, range_km int, "
        "flight_number string, departure_airport bigint, arrival_airport bigint, "
        "departure_time timestamp_ntz, arrival_time timestamp_ntz, first_name string, last_name string, email string, "
        "seat_number string, price decimal(10,2), weight decimal(5,2), discount decimal(5,2), table_name string, "
        "operation string, operation_time timestamp_ntz, user_name string, old_values string, new_values string"
    ),
}


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of a stored table or feed as a DDL string."""
    return TABLES[name].ddl if name in TABLES else FEEDS[name]


def get_referencing_foreign_keys(parent: Table) -> list[tuple[Table, Field]]:
    """Return a (child table, field) pair for each foreign key that references `parent`."""
    return [
        (table, key)
        for table in TABLES.values()
        for key in table.foreign_keys
        if key.parent == parent.name
    ]
