"""Streaming seat reservations and bookings. Apart from redeliveries, requests must arrive in `request_seq` order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.functions import exprs
from skyledger.operators.booking import (
    RESERVATION_COLUMNS,
    issued_tickets,
    reserve_seats,
)
from skyledger.operators.flights import (
    availability,
    flight_occupancy,
    filter_valid_foreign_keys,
)
from skyledger.operators.ids import read_largest_id
from skyledger.operators.requests import select_requests
from skyledger.plans.joins import lookup_join
from skyledger.plans.pruning import BatchKeys
from skyledger.plans.running import with_row_numbers
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database
from skyledger.sources.store import Version
from skyledger.streaming.base import TableStream


class ReservationStream(TableStream):
    """Validates each reservation against all tickets sold so far. Maintains `tickets`, `occupancy` and `decisions`."""

    feed, sequence, ordered = "app_requests", "request_seq", True

    def create_tables(self, version: Version) -> None:
        version.write_sorted("tickets", self.db.tickets, "flight_id")
        version.write_sorted("occupancy", flight_occupancy(self.db), "flight_id")
        version.write_sorted("known_passengers", self.db.passengers.select("id"), "id")
        version.declare(
            "decisions",
            "request_seq bigint, flight_id bigint, seat_number string, status string, ticket_id bigint, fault string",
            sorted_by="request_seq",
        )
        version.notes["last_ticket_id"] = read_largest_id(self.db.tickets)

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        return self.unseen(
            select_requests(batch_df, "reserve", *RESERVATION_COLUMNS), "decisions"
        )

    def apply(self, df: DataFrame, version: Version) -> None:
        flight_keys = BatchKeys(df, "flight_id")
        passengers_df = self.stored("known_passengers", BatchKeys(df, "passenger_id"))
        db = Database.of(
            self.db.spark,
            tickets=self.stored("tickets", flight_keys),
            passengers=passengers_df,
        )
        occupancy_df = self.stored("occupancy", flight_keys)
        last_ticket_id = lit(version.notes["last_ticket_id"])
        decisions_df = materialize(reserve_seats(db, df, last_ticket_id, occupancy_df))
        issued_df = issued_tickets(decisions_df, "ticket_price")
        updated_occupancy_df = occupancy_df.join(
            issued_df.groupBy("flight_id").count(), "flight_id"
        ).selectExpr(
            "flight_id", "occupied_seats + count AS occupied_seats", "capacity"
        )
        version.merge("occupancy", updated_occupancy_df, key=["flight_id"])
        version.append(
            "decisions", decisions_df.drop("passenger_id", "price", "ticket_price")
        )
        version.append("tickets", issued_df)
        version.notes["last_ticket_id"] += issued_df.count()

    def result(self) -> DataFrame:
        return self.store.read("decisions").drop("fault")


class AvailabilityStream(TableStream):
    """Aggregates web bookings per flight into `availability` and records the booking that filled each flight."""

    feed, sequence, ordered = "app_requests", "request_seq", True
    _LABEL = f"{availability('tickets_sold', 'capacity')} AS availability"

    def create_tables(self, version: Version) -> None:
        occupancy_df = flight_occupancy(self.db).where("capacity IS NOT NULL")
        count_exprs = ("0L AS new_bookings", "occupied_seats AS tickets_sold")
        availability_df = occupancy_df.selectExpr(
            "flight_id",
            "capacity",
            *count_exprs,
            self._LABEL,
            "bigint(NULL) AS filled_by",
        )
        version.write_sorted("availability", availability_df, "flight_id")
        version.write_sorted("known_passengers", self.db.passengers.select("id"), "id")
        version.declare(
            "bookings",
            "request_seq bigint, flight_id bigint, passenger_id bigint",
            "request_seq",
        )

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        return self.unseen(
            select_requests(batch_df, "book", "flight_id", "passenger_id"), "bookings"
        )

    def apply(self, df: DataFrame, version: Version) -> None:
        sales_df = filter_valid_foreign_keys(
            df,
            passenger_id=self.stored("known_passengers", BatchKeys(df, "passenger_id")),
        )
        sales_df = lookup_join(
            sales_df,
            self.stored("availability", BatchKeys(df, "flight_id")),
            "flight_id",
            how="inner",
        )
        agg_exprs = exprs(
            "max(new_bookings) + count(*) AS new_bookings",
            "max(tickets_sold) + count(*) AS tickets_sold",
            "max(if(tickets_sold + sale = capacity, request_seq, filled_by)) AS filled_by",
        )
        sales_by_flight = with_row_numbers(
            sales_df, "sale", ["request_seq"], by=["flight_id"]
        ).groupBy("flight_id", "capacity")
        version.merge(
            "availability",
            sales_by_flight.agg(*agg_exprs).selectExpr("*", self._LABEL),
            key=["flight_id"],
        )
        version.append("bookings", df)

    def result(self) -> DataFrame:
        return self.store.read("availability")
