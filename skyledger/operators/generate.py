"""Synthetic test data at any scale. Ids are contiguous from 1, and the output is deterministic for a given seed."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.functions.times import timestamp
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.joins import with_join_hint
from skyledger.plans.running import preceding, with_row_numbers, with_running_aggregates
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import get_target_parallelism
from skyledger.schema import FLIGHTS, TICKETS
from skyledger.sources.database import Database

# Inclusive ranges for generated values.
PLANE_SEATS = (100, 300)
PLANE_RANGE_KM = (2000, 15000)
FLIGHT_HOURS = (1, 12)
TICKETS_PER_FLIGHT = (119, 179)
SEAT_ROWS = (1, 30)
SEAT_LETTERS = "ABCDEF"
TICKET_PRICE = (50, 500)
BAG_KG = (5, 30)

# 70% of tickets have a bag. For a full dataset, the bag count assumes 150 tickets per flight.
BAG_PERCENT = 70
NOMINAL_TICKETS_PER_FLIGHT = 150
DEFAULT_YEAR = 2025

# Components of synthetic names.
SYLLABLES = "ba bel cor da en fen gal ha is jun ka lo mar nor o pel quin ra sol tam u vi wen xa yor zu".split()
AIRPORT_KINDS = ("Airfield", "Airport", "International", "Regional")
COMPANY_KINDS = (" Air", " Aviation", " Group", " and Partners", ", Inc.", ", Ltd.")
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")


class TableSizes(NamedTuple):
    """Row counts to generate per table. Ticket and baggage counts are derived from the flights."""

    airports: int
    airlines: int
    planes: int
    flights: int
    passengers: int


def get_table_sizes(db: Database) -> TableSizes:
    """Return the table row counts of an existing database."""
    return TableSizes(
        *run_concurrently(db.spark, [db[name].count for name in TableSizes._fields])
    )


def generate_database(
    spark: SparkSession,
    sizes: TableSizes,
    seed: int = DEFAULT_SEED,
    year: int = DEFAULT_YEAR,
) -> Database:
    """Generate all seven loadable tables, satisfying every constraint.

    Generated ids are contiguous, so a sampled row number can be used as a foreign key without a lookup.
    """
    flights = _generate_flights(spark, sizes, seed, year)
    ticket_blocks = materialize(_allocate_ticket_blocks(flights, seed))
    ticket_count = ticket_blocks.selectExpr("coalesce(sum(n_tickets), 0)").first()[0]
    bag_count = sizes.flights * NOMINAL_TICKETS_PER_FLIGHT * BAG_PERCENT // 100
    bags = spark.range(1, bag_count + 1).selectExpr("id", "id AS ticket_id")
    bags = KeyedRandom(seed, "'all bags'").shuffle(bags, "ticket_id", ticket_count)
    return Database.of(
        spark,
        airports=generate_airports(spark, sizes.airports, seed),
        airlines=generate_airlines(spark, sizes.airlines, seed),
        planes=generate_planes(spark, sizes.planes, seed),
        flights=flights,
        passengers=generate_passengers(spark, sizes.passengers, seed),
        tickets=_generate_tickets(ticket_blocks, sizes.passengers, seed),
        baggage=_with_random_weight(bags, seed),
    )


def generate_airports(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate airports with a synthetic name, city and country."""
    rng = KeyedRandom(seed, "id")
    return spark.range(1, count + 1).selectExpr(
        "id",
        f"{_random_name_sql(rng, 'airport', 3)} || ' ' || {rng.word('airport kind', AIRPORT_KINDS)} AS name",
        f"{_random_name_sql(rng, 'city', 3)} AS city",
        f"{_random_name_sql(rng, 'country', 2)} || 'land' AS country",
    )


def generate_airlines(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate airlines with a synthetic company name."""
    return spark.range(1, count + 1).selectExpr(
        "id", f"{_company_name_sql(KeyedRandom(seed, 'id'), 'airline')} AS name"
    )


def generate_planes(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate planes with a numbered model, a synthetic manufacturer, and random capacity and range."""
    rng = KeyedRandom(seed, "id")
    return spark.range(1, count + 1).selectExpr(
        "id",
        "'Model-' || id AS model",
        f"{_company_name_sql(rng, 'manufacturer')} AS manufacturer",
        f"int({rng.integer('capacity', *PLANE_SEATS)}) AS capacity",
        f"int({rng.integer('range', *PLANE_RANGE_KM)}) AS range_km",
    )


def generate_passengers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate passengers with synthetic names. Each email includes the passenger id to guarantee uniqueness."""
    rng = KeyedRandom(seed, "id")
    return spark.range(1, count + 1).selectExpr(
        "id",
        f"{_random_name_sql(rng, 'first name', 2)} AS first_name",
        f"{_random_name_sql(rng, 'last name', 3)} AS last_name",
        f"lower(first_name || '.' || last_name) || id || '@' || {rng.word('mail host', EMAIL_DOMAINS)} AS email",
    )


def generate_flights(
    db: Database,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Generate flights for the existing airports, airlines and planes. `count` defaults to the current flight count."""
    sizes = get_table_sizes(db)
    flights = _generate_flights(
        db.spark, sizes if count is None else sizes._replace(flights=count), seed, year
    )
    parent_tables = {key.parent for key in FLIGHTS.foreign_keys}
    columns = flights.columns
    id_lookups = {
        name: with_row_numbers(
            db[name].selectExpr("id AS drawn"), "position", ["drawn"], rescan=True
        )
        for name in parent_tables
    }
    for key in FLIGHTS.foreign_keys:
        flights = flights.withColumnRenamed(key.name, "position").join(
            id_lookups[key.parent], "position"
        )
        flights = flights.drop("position").withColumnRenamed("drawn", key.name)
    return flights.selectExpr(*columns)


def generate_tickets(db: Database, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate tickets for the existing flights, ignoring capacity. Seat numbers may repeat within a flight.

    Existing passengers are sampled without replacement, with a new permutation each time all have been assigned.
    """
    passenger_count = db.passengers.count()
    tickets = _generate_tickets(
        _allocate_ticket_blocks(db.flights, seed), passenger_count, seed
    )
    passenger_lookup = with_row_numbers(
        db.passengers.selectExpr("id AS passenger_id"),
        "position",
        ["passenger_id"],
        rescan=True,
    )
    assigned_tickets = tickets.withColumnRenamed("passenger_id", "position").join(
        with_join_hint(passenger_lookup, passenger_count), "position"
    )
    return assigned_tickets.selectExpr(*TICKETS.columns)


def generate_baggage(
    db: Database, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `count` existing tickets (70% by default) and generate one bag for each."""
    ticket_count = db.tickets.count()
    count = ticket_count * BAG_PERCENT // 100 if count is None else count
    if count > ticket_count:
        raise ValueError(f"Cannot give {count} bags to {ticket_count} tickets.")
    ticket_sort_keys = db.tickets.selectExpr(
        "id AS ticket_id", f"{KeyedRandom(seed, 'id').bits('bag lot')} AS lot"
    )
    return _with_random_weight(
        with_row_numbers(
            ticket_sort_keys, "id", ["lot", "ticket_id"], rescan=True
        ).where(f"id <= {count:d}"),
        seed,
    )


def _generate_flights(
    spark: SparkSession, sizes: TableSizes, seed: int, year: int
) -> DataFrame:
    """Generate flights whose foreign keys are 1-based row numbers in the parent tables."""
    if sizes.flights and (sizes.airports < 2 or not sizes.airlines or not sizes.planes):
        raise ValueError("Flights need at least two airports, an airline and a plane.")
    rng = KeyedRandom(seed, "id")
    year_start = datetime(year, 1, 1)
    offset_seconds_sql = rng.integer(
        "departure time",
        0,
        int((datetime(year + 1, 1, 1) - year_start).total_seconds()) - 1,
    )
    arrival_index_sql = (
        f"departure_airport + {rng.integer('arrival airport', 0, sizes.airports - 2)}"
    )
    return spark.range(1, sizes.flights + 1).selectExpr(
        f"{rng.integer('plane', 1, sizes.planes)} AS plane_id",
        "id",
        "'FL-' || if(id < 1000, lpad(string(id), 4, '0'), string(id)) AS flight_number",
        f"{rng.integer('airline', 1, sizes.airlines)} AS airline_id",
        f"{rng.integer('departure airport', 1, sizes.airports)} AS departure_airport",
        f"1 + pmod({arrival_index_sql}, {sizes.airports}) AS arrival_airport",
        f"{timestamp(year_start)} + INTERVAL '1' SECOND * {offset_seconds_sql} AS departure_time",
        f"departure_time + INTERVAL '1' HOUR * {rng.integer('duration', *FLIGHT_HOURS)} AS arrival_time",
    )


def _allocate_ticket_blocks(flights: DataFrame, seed: int) -> DataFrame:
    """Return each flight's ticket count and the cumulative ticket count of all flights with lower ids."""
    ticket_count_sql = KeyedRandom(seed, "id").integer("tickets", *TICKETS_PER_FLIGHT)
    counts = flights.selectExpr("id AS flight_id", f"{ticket_count_sql} AS n_tickets")
    return with_running_aggregates(
        counts,
        [],
        ["flight_id"],
        {"tickets_before": preceding.sum("n_tickets")},
        rescan=True,
    )


def _generate_tickets(
    ticket_blocks: DataFrame, passenger_count: int, seed: int
) -> DataFrame:
    """Generate tickets whose `passenger_id` is a 1-based row number in the passengers table."""
    if not passenger_count and not ticket_blocks.isEmpty():
        raise ValueError("Tickets need at least one passenger.")
    permutation_size = max(passenger_count, 1)
    rng = KeyedRandom(seed, "id")
    permutation_rng = KeyedRandom(seed, f"(id - 1) div {permutation_size}")
    tickets = ticket_blocks.repartition(
        get_target_parallelism(ticket_blocks.sparkSession), "flight_id"
    ).selectExpr(
        "flight_id",
        "explode(sequence(tickets_before + 1, tickets_before + n_tickets)) AS id",
    )
    round_robin_tickets = tickets.selectExpr(
        "id",
        "flight_id",
        f"1 + (id - 1) % {permutation_size} AS passenger_id",
        f"string({rng.integer('seat row', *SEAT_ROWS)}) || {rng.code('seat letter', SEAT_LETTERS, 1)} AS seat_number",
        f"CAST({rng.amount('price', *TICKET_PRICE)} AS decimal(10,2)) AS price",
    )
    return permutation_rng.shuffle(
        round_robin_tickets, "passenger_id", permutation_size
    ).selectExpr(*TICKETS.columns)


def _with_random_weight(bags: DataFrame, seed: int) -> DataFrame:
    weight_sql = KeyedRandom(seed, "id").amount("weight", *BAG_KG)
    return bags.selectExpr(
        "id", "ticket_id", f"CAST({weight_sql} AS decimal(5,2)) AS weight"
    )


def _random_name_sql(rng: KeyedRandom, salt: str, syllable_count: int) -> str:
    return f"initcap(concat({', '.join(rng.word(f'{salt} {index}', SYLLABLES) for index in range(syllable_count))}))"


def _company_name_sql(rng: KeyedRandom, salt: str) -> str:
    return (
        f"{_random_name_sql(rng, salt, 3)} || {rng.word(f'{salt} kind', COMPANY_KINDS)}"
    )
