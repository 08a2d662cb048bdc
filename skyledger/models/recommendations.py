"""Recommend new destinations to each passenger, based on passengers with the same home airport.

A passenger's home airport is the one they use most, down-weighted by its overall popularity as in TF-IDF.
For each home airport, destinations are ranked by the fraction of its passengers who have visited them. If a
passenger has visited n destinations, their top five unvisited ones are within the first n + 5 of that ranking.
The cost is therefore linear in the number of tickets, with no passenger self-join or passenger-airport cross join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.operators.flights import filter_valid_foreign_keys, get_flight_schedule
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.running import with_row_numbers
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database

HOLDOUT_CONDITION = "id % 5 = 0"

# Smoothing pseudo-count that shrinks scores toward global popularity for home airports with few passengers.
PRIOR_PASSENGERS = 30

_VISIT_KEY = ("passenger_id", "airport_id")


@dataclass(frozen=True)
class Recommendations:
    """Recommended destinations, and one row of holdout hit counts for the model and a popularity baseline."""

    suggestions: DataFrame
    quality: DataFrame


def destination_recommendations(db: Database, top_k: int = 5) -> Recommendations:
    """Recommend `top_k` unvisited destinations per passenger. Held-out tickets are used only for evaluation."""
    visits = materialize(_visits(db))
    visited = visits.where("arrived")
    n_passengers = max(visited.select("passenger_id").distinct().count(), 1)
    visit_rates = visited.groupBy("airport_id").agg(
        expr(f"count(*) / {n_passengers} AS popularity")
    )
    popularity = materialize(_with_rank(visit_rates, "popularity"))
    home_airports = materialize(
        _home_airports(visits, popularity, n_passengers).selectExpr(
            "*", f"n_seen + {top_k:d} AS depth"
        )
    )
    rankings = materialize(
        _rank_destinations_by_home(visited, home_airports, popularity)
    )

    candidate_ranks = home_airports.selectExpr(
        "passenger_id", "home", "explode(sequence(1, depth)) AS rank"
    )
    suggestions = _top_unvisited(
        candidate_ranks.join(
            with_join_hint(rankings, rankings.count()), ["home", "rank"]
        ),
        visited,
        top_k,
    )
    suggestions = materialize(
        suggestions.select("passenger_id", "position", "airport_id", "score")
    )
    baseline = _top_unvisited(
        candidate_ranks.join(with_join_hint(popularity, popularity.count()), "rank"),
        visited,
        top_k,
    )

    all_suggestions = union_all(
        [suggestions.selectExpr("*", "true AS learned"), baseline.select(*_VISIT_KEY)]
    )
    hits = all_suggestions.join(visits.where("tested"), list(_VISIT_KEY), "left_semi")
    metrics = hits.selectExpr(
        "count(learned) AS hits", "count(*) - count(learned) AS baseline_hits"
    )
    return Recommendations(suggestions, metrics)


def _visits(db: Database) -> DataFrame:
    """Aggregate tickets by passenger and airport.

    `uses` counts departures and arrivals in the training set. `arrived` and `tested` flag an arrival in the
    training and holdout sets respectively.
    """
    flights = filter_valid_foreign_keys(
        get_flight_schedule(db), arrival_airport=db.airports
    )
    endpoints = lookup_join(db.tickets, flights, "flight_id", how="inner").selectExpr(
        "passenger_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "stack(2, departure_airport, false, arrival_airport, true) AS (airport_id, lands)",
    )
    aggregations = exprs(
        "count_if(NOT held_out) AS uses",
        "any(lands AND NOT held_out) AS arrived",
        "any(lands AND held_out) AS tested",
    )
    return filter_valid_foreign_keys(
        endpoints.where("airport_id IS NOT NULL")
        .groupBy(*_VISIT_KEY)
        .agg(*aggregations),
        passenger_id=db.passengers,
    )


def _home_airports(
    visits: DataFrame, popularity: DataFrame, n_passengers: int
) -> DataFrame:
    """Infer each passenger's `home` airport and count the destinations they have visited."""
    affinity_score = f"-uses * ln(coalesce(popularity, 0) + 1 / {n_passengers})"
    return (
        lookup_join(visits.where("uses > 0"), popularity, "airport_id")
        .groupBy("passenger_id")
        .agg(
            *exprs(
                f"max(struct({affinity_score}, airport_id)).airport_id AS home",
                "count_if(arrived) AS n_seen",
            )
        )
        .where("n_seen > 0")
    )


def _with_rank(
    destinations: DataFrame, score_col: str, *partition_by: str
) -> DataFrame:
    """Add a `rank` column ordered by `score_col` descending, breaking ties by lowest airport id."""
    return with_row_numbers(
        destinations.selectExpr("*", f"-{score_col} AS descending"),
        "rank",
        ["descending", "airport_id"],
        partition_by,
    )


def _rank_destinations_by_home(
    visited: DataFrame, home_airports: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank destinations for each home airport, covering the maximum depth its passengers need.

    Destinations with no visitors from a home airport stay in global popularity order, so only the most
    popular of them need to be included as candidates.
    """
    home_stats = home_airports.groupBy("home").agg(
        *exprs("count(*) AS n_passengers", "max(depth) AS depth")
    )
    popular_candidates = home_stats.selectExpr(
        "home", "explode(sequence(1, depth)) AS rank"
    ).join(popularity, "rank")
    candidates = union_all(
        [
            visited.join(home_airports, "passenger_id"),
            popular_candidates.select("home", "airport_id"),
        ]
    )
    candidates = candidates.groupBy("home", "airport_id").agg(
        expr("count(passenger_id) AS n_visitors")
    )
    score = f"(n_visitors + {PRIOR_PASSENGERS} * popularity) / (n_passengers + {PRIOR_PASSENGERS})"
    scored = candidates.join(popularity, "airport_id").join(home_stats, "home")
    return _with_rank(
        scored.selectExpr("home", "airport_id", f"{score} AS score"), "score", "home"
    )


def _top_unvisited(ranked: DataFrame, visited: DataFrame, top_k: int) -> DataFrame:
    position = "row_number() OVER (PARTITION BY passenger_id ORDER BY rank) AS position"
    return (
        ranked.join(visited, list(_VISIT_KEY), "left_anti")
        .selectExpr("*", position)
        .where(f"position <= {top_k:d}")
    )
