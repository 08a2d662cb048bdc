"""Graph algorithms on the route network, with airports as nodes and routes as edges.

Flights are first aggregated to one row per route, so the graph does not grow with the schedule. Each
algorithm iterates until convergence and materializes every iteration.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from skyledger.functions import double, exprs
from skyledger.functions.times import interval, timestamp
from skyledger.operators.connections import MIN_LAYOVER
from skyledger.operators.flights import (
    HAS_POSITIVE_DURATION,
    get_flights_with_known_airports,
)
from skyledger.plans.components import connected_components, strong_components
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.scratch import IterationCheckpoints, materialize
from skyledger.sources.database import Database

STEPS_PER_EXTRAPOLATION = 8


def count_flights_by_route(db: Database) -> DataFrame:
    """Count flights per `origin` and `destination`, excluding unknown airports and self-loops."""
    flights = get_flights_with_known_airports(db).selectExpr(
        "departure_airport AS origin", "arrival_airport AS destination"
    )
    return (
        flights.where("origin <> destination")
        .groupBy("origin", "destination")
        .agg(expr("count(*) AS n_flights"))
    )


def fewest_legs(db: Database) -> DataFrame:
    """Return the minimum number of legs and the next hop (lowest id on ties) for each reachable airport pair.

    Runs a breadth-first search from all airports at once. Once the frontier stops growing, it is extended
    by known paths of doubling length instead of single edges, so that long chains need few iterations.
    """
    direct_routes = count_flights_by_route(db).selectExpr(
        "origin", "destination", "1 AS n_legs", "destination AS next_airport"
    )
    path_dfs = [materialize(direct_routes)]
    depth, stride, previous_size = 1, 1, 0
    while frontier_size := (
        frontier := path_dfs[-1].where(f"n_legs = {depth}")
    ).count():
        stride = min(2 * stride, depth) if frontier_size <= previous_size else stride
        known_paths = union_all(path_dfs)
        extensions = known_paths.where(f"n_legs <= {stride}").selectExpr(
            "origin AS via", "destination", "n_legs AS more_legs"
        )
        shortest_paths = (
            lookup_join(
                frontier.withColumnRenamed("destination", "via"),
                extensions,
                "via",
                how="inner",
            )
            .where("origin <> destination")
            .groupBy("origin", "destination", "more_legs")
            .agg(expr("min(next_airport) AS next_airport"))
            .groupBy("origin", "destination")
            .agg(
                expr(f"min(struct({depth} + more_legs AS n_legs, next_airport)) AS way")
            )
        )
        new_paths = shortest_paths.join(
            known_paths, ["origin", "destination"], "left_anti"
        )
        path_dfs.append(
            materialize(new_paths.selectExpr("origin", "destination", "way.*"))
        )
        depth = depth + stride
        previous_size = frontier_size
    return union_all(path_dfs)


def earliest_arrivals(
    db: Database, start: datetime, min_layover: timedelta = MIN_LAYOVER
) -> DataFrame:
    """Return the earliest arrival at each airport from the busiest departure airport, leaving at or after `start`.

    Iteration k finds the airports reached earlier with k legs than with fewer, and only those form the next
    frontier. An airport's last update is therefore its earliest arrival, with the fewest legs on ties.
    """
    valid_flights = get_flights_with_known_airports(db).where(HAS_POSITIVE_DURATION)
    eligible_flights = valid_flights.where(f"departure_time >= {timestamp(start)}")
    flights = materialize(
        eligible_flights.selectExpr(
            "departure_airport",
            "arrival_airport AS destination",
            "departure_time",
            "arrival_time",
        )
    )
    busiest_airport = (
        valid_flights.groupBy("departure_airport")
        .count()
        .orderBy(desc("count"), "departure_airport")
        .limit(1)
    )
    frontier = busiest_airport.selectExpr(
        "departure_airport AS origin",
        "departure_airport",
        f"{timestamp(start)} AS ready_at",
    )
    best_arrivals = []
    n_legs = 0
    checkpoints = IterationCheckpoints(db.spark)
    while True:
        n_legs += 1
        arrivals = (
            flights.join(frontier, "departure_airport")
            .where("departure_time >= ready_at AND destination <> origin")
            .groupBy("origin", "destination")
            .agg(*exprs("min(arrival_time) AS earliest_arrival", f"{n_legs} AS n_legs"))
        )
        earliest_expr = expr("min(struct(earliest_arrival, n_legs)) AS first")
        merged = (
            union_all([*best_arrivals, arrivals])
            .groupBy("origin", "destination")
            .agg(earliest_expr)
        )
        with checkpoints.next():
            best_arrivals = [
                materialize(merged.selectExpr("origin", "destination", "first.*"))
            ]
        frontier = (
            best_arrivals[0]
            .where(f"n_legs = {n_legs}")
            .selectExpr(
                "origin",
                "destination AS departure_airport",
                f"earliest_arrival + {interval(min_layover)} AS ready_at",
            )
        )
        if frontier.isEmpty():
            return best_arrivals[0]


def route_network_components(db: Database) -> DataFrame:
    """Return each airport's weakly (`network_id`) and strongly (`round_trip_group`) connected component.

    Each component is identified by its lowest airport id.
    """
    airports = db.airports.selectExpr("id AS node")
    edges = materialize(
        count_flights_by_route(db).selectExpr(
            "origin AS node", "destination AS neighbour"
        )
    )
    networks, round_trip_groups = run_concurrently(
        db.spark,
        [
            lambda: connected_components(airports, edges),
            lambda: strong_components(airports, edges),
        ],
    )
    return networks.selectExpr(
        "node AS airport_id", "component AS network_id", "size AS network_size"
    ).join(
        round_trip_groups.selectExpr(
            "node AS airport_id", "component AS round_trip_group", "size AS group_size"
        ),
        "airport_id",
    )


def airport_pagerank(
    db: Database, damping: float = 0.85, relative_error: float = 5e-5
) -> DataFrame:
    """Compute PageRank weighted by flight count. Dangling nodes distribute their score over all airports.

    Up to scaling, the scores solve x = 1 + Mx, where M is the damped transition matrix. If no airport's
    residual 1 + Mx - x exceeds e, each score's relative error is at most about 2e, which gives the stopping
    criterion. Fixed-point iteration needs about 80 steps to converge. Combining the last few steps to
    minimize the residual (restarted GMRES) cuts that to about a third.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    route_counts = materialize(count_flights_by_route(db))
    departure_counts = route_counts.groupBy("origin").agg(
        expr("sum(n_flights) AS n_departures")
    )
    transitions = lookup_join(route_counts, departure_counts, "origin").selectExpr(
        "origin",
        "destination",
        f"{double(damping)} * n_flights / n_departures AS share",
    )
    # Zero-weight self-loops preserve each airport's own columns through a propagation step.
    self_loops = db.airports.selectExpr(
        "id AS origin", "id AS destination", "0D AS share"
    )
    edges = materialize(transitions.unionByName(self_loops))
    edges = with_join_hint(edges, edges.count())

    state = db.airports.selectExpr("id AS origin", "0D AS estimate", "1D AS residual")
    max_residual = 1.0
    checkpoints = IterationCheckpoints(db.spark)
    while max_residual > relative_error / 2:
        with checkpoints.next():
            state, max_residual = _extrapolate(_propagate_residual(state, edges))
    total = state.selectExpr("sum(estimate)").scalar()
    return state.select(
        expr("origin AS airport_id"), (col("estimate") / total).alias("score")
    )


def _propagate_residual(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add columns `step0`, `step1`, etc., holding the residual after that many propagation steps."""
    state = state.withColumnRenamed("residual", "step0")
    for step in range(STEPS_PER_EXTRAPOLATION):
        passthrough_exprs = [
            f"sum(if(origin = destination, {column}, 0)) AS {column}"
            for column in state.columns[1:]
        ]
        next_step_expr = f"sum(share * step{step}) AS step{step + 1}"
        state = (
            edges.join(state, "origin")
            .groupBy("destination")
            .agg(*exprs(*passthrough_exprs, next_step_expr))
        )
        state = state.withColumnRenamed("destination", "origin")
    return materialize(state)


def _extrapolate(steps: DataFrame) -> tuple[DataFrame, float]:
    """Add a weighted sum of the steps to the estimate, and return the new state and its maximum residual.

    Least-squares weights are used only if they outperform fixed-point iteration, which always converges.
    """
    n_steps = STEPS_PER_EXTRAPOLATION
    deltas = [f"(step{step} - step{step + 1})" for step in range(n_steps)]
    dot_products = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in deltas
        for right in [*deltas, "step0"]
    ]
    system = np.reshape(
        steps.selectExpr(f"array({', '.join(dot_products)})").first()[0],
        (n_steps, n_steps + 1),
    )
    fitted_weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-14)[0]

    def weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
        return (
            "("
            + " + ".join(
                f"{double(weight)} * {term}" for weight, term in zip(weights, terms)
            )
            + ")"
        )

    def norms_sql(weights: np.ndarray) -> str:
        abs_residual = f"abs(step0 - {weighted_sum_sql(weights, deltas)})"
        return f"struct(coalesce(sum({abs_residual}), 0) AS total, coalesce(max({abs_residual}), 0) AS largest)"

    fitted, baseline = steps.selectExpr(
        f"{norms_sql(fitted_weights)} AS fitted",
        f"{norms_sql(np.ones(n_steps))} AS plain",
    ).first()
    weights, residual_norms = (
        (fitted_weights, fitted)
        if fitted.total < baseline.total
        else (np.ones(n_steps), baseline)
    )
    state = steps.selectExpr(
        "origin",
        f"estimate + {weighted_sum_sql(weights, [f'step{step}' for step in range(n_steps)])} AS estimate",
        f"step0 - {weighted_sum_sql(weights, deltas)} AS residual",
    )
    return state, residual_norms.largest
