"""Sampling a large database into a small test database while preserving referential integrity."""

from pyspark.sql import DataFrame

from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.operators.flights import filter_valid_foreign_keys
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database


def sample_database(
    db: Database, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> Database:
    """Return a random sample of flights with their tickets, baggage and all rows they reference."""
    flights = db.flights.where(
        KeyedRandom(seed, "id").chance("sampled flight", fraction)
    )
    tickets = materialize(filter_valid_foreign_keys(db.tickets, flight_id=flights))

    def get_referenced_ids(df: DataFrame, *foreign_keys: str) -> DataFrame:
        return df.selectExpr(
            f"explode(array({', '.join(foreign_keys)})) AS id"
        ).distinct()

    return Database.of(
        db.spark,
        flights=flights,
        tickets=tickets,
        baggage=filter_valid_foreign_keys(db.baggage, ticket_id=tickets),
        passengers=filter_valid_foreign_keys(
            db.passengers, id=get_referenced_ids(tickets, "passenger_id")
        ),
        planes=filter_valid_foreign_keys(
            db.planes, id=get_referenced_ids(flights, "plane_id")
        ),
        airlines=filter_valid_foreign_keys(
            db.airlines, id=get_referenced_ids(flights, "airline_id")
        ),
        airports=filter_valid_foreign_keys(
            db.airports,
            id=get_referenced_ids(flights, "departure_airport", "arrival_airport"),
        ),
    )
