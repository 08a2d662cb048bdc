"""Jobs for revenue reports, sales anomalies and approximate aggregates over all tickets."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import sales, sketches
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def airline_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report flights, seats, tickets, revenue and load factor per airline and month, with totals."""
    return sales.airline_revenue_rollup(Database.open(spark, source))


def top_routes_per_airline(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """List each airline's top routes by ticket count."""
    return sales.top_routes_per_airline(Database.open(spark, source), top)


def current_plane_discounts(spark: SparkSession, source: str) -> DataFrame:
    """Report each plane's current and previous discount, along with its flights and revenue."""
    return sales.current_plane_discounts(Database.open(spark, source))


def seats_sold_twice(spark: SparkSession, source: str) -> DataFrame:
    """Find the seats that were sold more than once on a flight."""
    return sales.seats_sold_twice(Database.open(spark, source))


def rebook_oversold_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Match each oversold ticket to the next flight on its route with an available seat."""
    return sales.rebook_oversold_tickets(Database.open(spark, source))


def ticket_price_outliers(
    spark: SparkSession, source: str, factor: int = 5
) -> DataFrame:
    """Flag tickets whose price is an outlier relative to the route median."""
    return sales.ticket_price_outliers(Database.open(spark, source), factor)


def approx_distinct_passengers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish `passenger_sketches` per airline and month, and estimate distinct passengers from them."""
    sketches_df = sketches.passenger_sketches(Database.open(spark, source))
    store = Store(spark, output).publish(passenger_sketches=sketches_df)
    return sketches.approx_distinct_passengers(store.read("passenger_sketches"))


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of each airline's ticket prices."""
    return sketches.approx_price_quantiles(Database.open(spark, source))


def approx_frequent_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: accounts that hold at least a thousandth of all tickets."""
    return sketches.approx_frequent_passengers(Database.open(spark, source))


def approx_airline_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the passenger overlap between each pair of airlines."""
    return sketches.approx_airline_overlap(Database.open(spark, source))
