"""Flight search by number or by route.

A search form has a flight number and two airport names, all optional. It resolves to the first matching
outcome:

* AMBIGUOUS: both names are given and one of them matches multiple airports. No flights are returned.
* ROUTE: each name matches exactly one airport. The flight number is ignored, even if the route has no flights.
* NUMBER: a flight number is given.
* NO_CRITERION: no flights are returned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.functions import exprs
from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.operators.flights import (
    DETAIL_COLUMNS,
    get_enriched_flights,
    get_flights_with_availability,
    filter_valid_foreign_keys,
)
from skyledger.operators.requests import select_requests
from skyledger.plans.joins import lookup_join, semi_join, tiled_join
from skyledger.plans.running import with_row_numbers
from skyledger.plans.scratch import materialize, materialize_all
from skyledger.sources.database import Database

FORM_COLUMNS = ("asked_number", "asked_departure", "asked_arrival")
QUOTE_RANGE = (100, 1000)
FORMS_PER_TILE = 500

_REQUEST_FORM_EXPRS = (
    "coalesce(flight_number, '') AS asked_number",
    "coalesce(departure_name, '') AS asked_departure",
    "coalesce(arrival_name, '') AS asked_arrival",
)


def search_forms(db: Database) -> DataFrame:
    """Return the distinct forms across all search requests, treating nulls as empty strings."""
    return (
        db.app_requests.where("kind = 'search'")
        .selectExpr(*_REQUEST_FORM_EXPRS)
        .distinct()
    )


def search_flights(
    db: Database, forms: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per form and matching flight, with flight details, a price quote and availability.

    Uses a tiled join to handle skew, since a popular route has both many forms and many flights.
    """
    flights = get_flights_with_availability(db).drop("tickets_sold", "revenue")
    join_inputs = materialize_all(
        forms=_resolve_search_forms(db, forms).select(*FORM_COLUMNS, "criterion"),
        flights=flights,
    )
    matches = tiled_join(
        join_inputs["forms"],
        _explode_by_criterion(join_inputs["flights"]),
        "criterion",
        tile_side=FORMS_PER_TILE,
    )
    quotes = quote_prices(matches, [*FORM_COLUMNS, "flight_id"], seed)
    return quotes.selectExpr(
        *FORM_COLUMNS, "flight_id", *DETAIL_COLUMNS, "price", "availability"
    )


def find_flights(
    db: Database,
    flight_number: str | None = None,
    departure: str | None = None,
    arrival: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a single search. Flights are filtered first, so only tickets for matching flights are counted."""
    if not flight_number and not (departure and arrival):
        raise ValueError("A search needs a flight number or both airport names.")
    values = (flight_number, departure, arrival)
    form = db.spark.range(1).select(
        *(lit(value or "").alias(name) for name, value in zip(FORM_COLUMNS, values))
    )
    flights = db.flights.selectExpr(
        "*", "departure_airport AS departure_id", "arrival_airport AS arrival_id"
    )
    matches = _explode_by_criterion(flights).join(
        _resolve_search_forms(db, form), "criterion", "left_semi"
    )
    matches = materialize(matches.select(db.flights.columns))
    return search_flights(
        db.replace(
            flights=matches,
            tickets=filter_valid_foreign_keys(db.tickets, flight_id=matches),
        ),
        form,
        seed,
    )


def search_outcomes(db: Database) -> DataFrame:
    """Return each search request's outcome with its counts of matching and available flights."""
    searches = _resolve_search_forms(
        db, select_requests(db.app_requests, "search", *_REQUEST_FORM_EXPRS)
    )
    return _with_flight_counts(db, searches).selectExpr(
        "request_seq",
        "departure_id",
        "arrival_id",
        "outcome",
        "n_flights",
        "n_available",
    )


def unserved_route_demand(db: Database) -> DataFrame:
    """Return search demand for routes that have no flights or are fully booked."""
    searches = _resolve_search_forms(
        db,
        select_requests(
            db.app_requests, "search", "passenger_id", *_REQUEST_FORM_EXPRS
        ),
    )
    demand = (
        searches.where("outcome = 'ROUTE'")
        .groupBy("criterion")
        .agg(
            *exprs(
                "count(*) AS n_searches", "count(DISTINCT passenger_id) AS n_passengers"
            )
        )
    )
    return (
        _with_flight_counts(db, demand)
        .where("n_available = 0")
        .selectExpr(
            "criterion.departure_id AS departure_airport",
            "criterion.arrival_id AS arrival_airport",
            "n_searches",
            "n_passengers",
            "n_flights",
            "if(n_flights = 0, 'NO_FLIGHT', 'ALL_FULL') AS reason",
        )
    )


def flights_by_number(db: Database, flight_numbers: DataFrame) -> DataFrame:
    """Return details of all flights whose `flight_number` appears in `flight_numbers`."""
    matches = semi_join(
        get_enriched_flights(db), "flight_number", flight_numbers, "flight_number"
    )
    return matches.select("flight_id", *DETAIL_COLUMNS)


def flights_by_route(db: Database, routes: DataFrame) -> DataFrame:
    """Return details of all direct flights on `routes`, given as `departure_name` and `arrival_name` pairs.

    A route is ignored unless each name matches exactly one airport.
    """
    forms = routes.selectExpr(
        "'' AS flight_number", "departure_name", "arrival_name"
    ).selectExpr(*_REQUEST_FORM_EXPRS)
    matches = get_enriched_flights(db).join(
        _resolve_search_forms(db, forms.distinct()),
        ["departure_id", "arrival_id"],
        "left_semi",
    )
    return matches.select("flight_id", *DETAIL_COLUMNS)


def airport_names(db: Database) -> DataFrame:
    """Return each airport `name` with its `n_airports` count, and its `airport_id` if the name is unique."""
    return db.airports.groupBy("name").agg(
        *exprs(
            "if(count(*) = 1, min(id), NULL) AS airport_id", "count(*) AS n_airports"
        )
    )


def airport_id_by_name(db: Database, name: str) -> int | None:
    """Return the id of the airport with this exact name, or None. Raise ValueError if the name is ambiguous."""
    match = airport_names(db).where(col("name") == name).first()
    if match and match.n_airports > 1:
        raise ValueError(f"{match.n_airports} airports are named {name!r}.")
    return match.airport_id if match else None


def quote_prices(
    df: DataFrame, key_columns: list[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random integer `price` keyed by `key_columns`. Quotes are for display only and never stored."""
    return df.selectExpr(
        "*",
        f"int({KeyedRandom(seed, ', '.join(key_columns)).integer('quote', *QUOTE_RANGE)}) AS price",
    )


def served_airports(db: Database) -> DataFrame:
    """Return the search form's options: the sorted names of airports with at least one departure or arrival."""
    served_ids = db.flights.selectExpr(
        "explode(array(departure_airport, arrival_airport)) AS id"
    ).distinct()
    names = db.airports.join(served_ids, "id", "left_semi").select("name").distinct()
    return with_row_numbers(names, "position", ["name"]).orderBy("position")


def _route_criterion_sql() -> str:
    return "struct('' AS number, departure_id, arrival_id)"


def _number_criterion_sql(number_column: str) -> str:
    return f"struct({number_column} AS number, bigint(NULL) AS departure_id, bigint(NULL) AS arrival_id)"


def _explode_by_criterion(flights: DataFrame) -> DataFrame:
    """Emit each flight twice, keyed by route and by number, so that one join handles both search types."""
    criteria_expr = (
        f"array({_route_criterion_sql()}, {_number_criterion_sql('flight_number')})"
    )
    return flights.selectExpr("*", f"explode({criteria_expr}) AS criterion")


def _resolve_search_forms(db: Database, forms: DataFrame) -> DataFrame:
    """Add `departure_id`, `arrival_id`, `outcome` and `criterion`, the join key used to match flights."""
    names = airport_names(db).where("name <> ''")
    for endpoint in ("departure", "arrival"):
        airport_lookup = names.selectExpr(
            f"name AS asked_{endpoint}",
            f"airport_id AS {endpoint}_id",
            f"n_airports AS {endpoint}_matches",
        )
        forms = lookup_join(forms, airport_lookup, f"asked_{endpoint}")
    outcome_expr = """CASE
        WHEN asked_departure <> '' AND asked_arrival <> '' AND greatest(departure_matches, arrival_matches) > 1
            THEN 'AMBIGUOUS'
        WHEN departure_id IS NOT NULL AND arrival_id IS NOT NULL THEN 'ROUTE'
        WHEN asked_number <> '' THEN 'NUMBER'
        ELSE 'NO_CRITERION' END"""
    criterion_expr = f"""CASE outcome
        WHEN 'ROUTE' THEN {_route_criterion_sql()} WHEN 'NUMBER' THEN {_number_criterion_sql("asked_number")} END"""
    return forms.selectExpr(
        "*", f"{outcome_expr} AS outcome", f"{criterion_expr} AS criterion"
    )


def _with_flight_counts(db: Database, searches: DataFrame) -> DataFrame:
    """Add `n_flights` and `n_available`, pre-aggregating flights by criterion to avoid join fan-out."""
    counts = (
        _explode_by_criterion(get_flights_with_availability(db))
        .groupBy("criterion")
        .agg(
            *exprs(
                "count(*) AS n_flights",
                "count_if(availability = 'Available') AS n_available",
            )
        )
    )
    return lookup_join(searches, counts, "criterion").fillna(
        0, ["n_flights", "n_available"]
    )
