"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every ticket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.functions.times import month_start
from skyledger.operators.flights import filter_valid_foreign_keys, get_flight_schedule
from skyledger.operators.sales import ROLLUP_LEVEL
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.running import with_row_numbers
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import get_target_parallelism
from skyledger.sources.database import Database

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2^13 hashes: at most 64 kB per sketch, with a standard error of at most 0.006 on an overlap.
THETA_PRECISION = 13
MAX_BROADCAST_SKETCHES = 1000
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def passenger_sketches(db: Database) -> DataFrame:
    """Return the ticket count and a HyperLogLog `sketch` of passenger ids per airline and departure month."""
    flights = db.flights.where(
        "airline_id IS NOT NULL AND departure_time IS NOT NULL"
    ).selectExpr(
        "id AS flight_id", "airline_id", f"{month_start('departure_time')} AS month"
    )
    return (
        db.tickets.where("passenger_id IS NOT NULL")
        .join(flights, "flight_id")
        .groupBy("airline_id", "month")
        .agg(
            *exprs(
                "count(*) AS n_tickets",
                f"hll_sketch_agg(passenger_id, {HLL_PRECISION}) AS sketch",
            )
        )
    )


def approx_distinct_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers by airline and month, by airline, and overall, using only `passenger_sketches`."""
    merged = sketches.rollup("airline_id", "month").agg(
        *exprs(
            ROLLUP_LEVEL,
            "sum(n_tickets) AS n_tickets",
            "hll_union_agg(sketch) AS sketch",
        )
    )
    # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
    estimate_expr = (
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_passengers"
    )
    return merged.selectExpr("level", "airline_id", "month", "n_tickets", estimate_expr)


def approx_price_quantiles(db: Database) -> DataFrame:
    """Return each airline's exact price range and approximate 50th, 90th and 99th percentiles."""
    measures = exprs(
        "count(*) AS n_tickets",
        "min(price) AS min_price",
        f"percentile_approx(price, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p",
        "max(price) AS max_price",
    )
    return (
        _get_airline_tickets(db)
        .groupBy("airline_id")
        .agg(*measures)
        .selectExpr(
            "airline_id",
            "n_tickets",
            "min_price",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_price",
        )
    )


def approx_frequent_passengers(db: Database, inverse_support: int = 1000) -> DataFrame:
    """Find passengers who hold at least 1 / `inverse_support` of all tickets with a non-null passenger.

    Partial aggregation means a frequent passenger is shuffled as only one row per task. This needs a
    single scan and no global merge of per-task summaries, and the counts are exact.
    """
    tickets_by_passenger = db.tickets.where("passenger_id IS NOT NULL").groupBy(
        "passenger_id"
    )
    counts = materialize(tickets_by_passenger.agg(expr("count(*) AS approx_tickets")))
    total = counts.selectExpr("sum(approx_tickets)").scalar()
    return counts.withColumn("total_tickets", total).where(
        f"approx_tickets * {inverse_support:d} >= total_tickets"
    )


def approx_airline_overlap(db: Database) -> DataFrame:
    """Estimate the Jaccard similarity of the passenger sets for each pair of airlines.

    Tickets are aggregated to one theta sketch per airline. Only the sketches are joined, once per result row.
    """
    tickets = _get_airline_tickets(db).where("passenger_id IS NOT NULL")
    sketch_expr = expr(f"theta_sketch_agg(passenger_id, {THETA_PRECISION}) AS sketch")
    # A self-union trims the sketch to its smallest hashes, making it independent of input order.
    trim_expr = f"theta_union(sketch, sketch, {THETA_PRECISION}) AS sketch"
    sketches = materialize(
        tickets.groupBy("airline_id")
        .agg(sketch_expr)
        .selectExpr("airline_id", trim_expr)
    )
    ranked = sketches.join(
        with_row_numbers(
            sketches.select("airline_id"), "rank", ["airline_id"], rescan=True
        ),
        "airline_id",
    )

    left = ranked.selectExpr("airline_id AS airline_a", "sketch AS a", "rank")
    right = ranked.where("rank > 1").repartition(
        get_target_parallelism(db.spark), "rank", "airline_id"
    )
    pairs = right.selectExpr(
        "airline_id AS airline_b",
        "sketch AS b",
        "explode(sequence(1, rank - 1)) AS rank",
    )
    pairs = pairs.join(
        with_join_hint(left, sketches.count(), MAX_BROADCAST_SKETCHES), "rank"
    )
    # Restrict the intersection to the union's sample so that the ratio is a simple proportion of that sample.
    intersection_size_expr = (
        "theta_sketch_estimate(theta_intersection(theta_intersection(a, b), either))"
    )
    return pairs.selectExpr(
        "*", f"theta_union(a, b, {THETA_PRECISION}) AS either"
    ).selectExpr(
        "airline_a",
        "airline_b",
        f"{intersection_size_expr} / theta_sketch_estimate(either) AS overlap",
    )


def _get_airline_tickets(db: Database) -> DataFrame:
    flights = filter_valid_foreign_keys(
        get_flight_schedule(db), airline_id=db.airlines
    ).select("flight_id", "airline_id")
    return lookup_join(db.tickets, flights, "flight_id", how="inner")
