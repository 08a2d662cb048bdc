"""Models beat their baselines on held-out data, avoid data leakage, and handle edge-case input."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from skyledger.jobs.models import score_flights, score_tickets
from skyledger.models.demand import flight_demand_forecast
from skyledger.models.recommendations import destination_recommendations
from skyledger.models.tickets import checked_bag_model, fare_estimates
from tests.harness import assert_same_rows, collect_rows

VALID_DURATION_TICKETS = "FROM tickets t JOIN flights f ON f.id = flight_id WHERE arrival_time > departure_time"
HAS_BAG = "EXISTS (FROM baggage WHERE ticket_id = t.id)"
FORECAST_FLIGHTS = """
    SELECT f.id, capacity, (SELECT count(*) FROM tickets WHERE flight_id = f.id) AS sold
    FROM flights f JOIN planes p ON p.id = plane_id WHERE capacity > 0"""

# Each model's expected rows, excluding the last column, which holds the prediction.
SCORED_ROWS = {
    "fare_estimates": f"SELECT t.id, flight_id % 5 = 0, price {VALID_DURATION_TICKETS}",
    "checked_bag_model": f"SELECT t.id, flight_id % 5 = 0, {HAS_BAG} {VALID_DURATION_TICKETS}",
    "flight_demand_forecast": f"{FORECAST_FLIGHTS} AND departure_time >= '2025-10-01'",
    "passenger_segments": f"""
        SELECT passenger_id, count(*), avg(ln(price::DOUBLE)), avg(({HAS_BAG})::INTEGER)
        FROM tickets t WHERE price > 0 AND passenger_id IN (SELECT id FROM passengers) GROUP BY passenger_id""",
}


@pytest.fixture(scope="module", autouse=True)
def started(medium, awkward, empty):
    for data in (medium, awkward, empty):
        data.start(*SCORED_ROWS, "destination_recommendations")


@pytest.mark.parametrize("job", SCORED_ROWS)
@pytest.mark.parametrize("name", ["medium", "awkward", "empty"])
def test_every_row_has_finite_prediction(request, name, job):
    data = request.getfixturevalue(name)
    assert_same_rows([row[:-1] for row in data.run(job)], data.sql(SCORED_ROWS[job]))
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in data.run(job))


def test_fare_model_beats_median_baseline(medium):
    rows = [row for row in medium.run("fare_estimates") if row.price > 0]
    median_price = median(row.price for row in rows if not row.held_out)
    median_error = median(
        abs(float(row.price) - row.estimated_price) for row in rows if row.held_out
    )
    assert median_error <= 0.7 * float(
        median(abs(row.price - median_price) for row in rows if row.held_out)
    )
    assert medium.published("fare_estimates", "quality")[
        0
    ].median_error == pytest.approx(median_error, rel=0.02)


def test_saved_model_scores_unseen_airline(medium):
    model = PipelineModel.load(medium.output("fare_estimates").folder("model"))
    unseen_df = medium.spark.sql("""
        SELECT 123456789 AS airline_id, '??' AS seat_number, TIMESTAMP_NTZ '2026-05-01 08:00:00' AS departure_time,
               TIMESTAMP_NTZ '2026-05-01 11:00:00' AS arrival_time""")
    assert 50 < model.transform(unseen_df).first().estimated_price < 500


@pytest.mark.parametrize("job", ["fare_estimates", "checked_bag_model"])
def test_reloaded_ticket_model_reproduces_predictions(medium, job):
    scored_df = score_tickets(medium.spark, medium.source, medium.output(job).root)
    assert scored_df.columns[-1] == medium.columns(job)[-1]
    assert_same_rows(
        collect_rows(scored_df), [(row.ticket_id, row[-1]) for row in medium.run(job)]
    )


def test_reloaded_forecast_model_requires_only_new_flights_and_planes(
    medium, dataset_of
):
    job = "flight_demand_forecast"
    expected = {
        row.flight_id: (*row[:2], row.forecast_tickets) for row in medium.run(job)[:20]
    }
    flights = [row for row in medium.table("flights") if row.id in expected]
    new_data = dataset_of(planes=medium.table("planes"), flights=flights)
    assert_same_rows(
        collect_rows(
            score_flights(new_data.spark, new_data.source, medium.output(job).root)
        ),
        expected.values(),
    )


def test_price_outlier_is_included_in_training(medium):
    (outlier,) = medium.sql(
        f"SELECT t.id {VALID_DURATION_TICKETS} AND flight_id % 5 <> 0 ORDER BY price DESC LIMIT 1"
    )
    perturbed_df = medium.db.tickets.withColumn(
        "price", expr(f"if(id = {outlier.id}, price * 0.999, price)")
    )
    estimates = {
        row.estimated_price
        for row in collect_rows(
            fare_estimates(medium.db.replace(tickets=perturbed_df)).predictions
        )
    }
    assert estimates != {row.estimated_price for row in medium.run("fare_estimates")}


def test_bag_model_meets_auc_threshold_and_is_calibrated(medium):
    rows = [row for row in medium.run("checked_bag_model") if row.held_out]
    positive_scores, negative_scores = (
        np.sort([row.bag_probability for row in rows if row.has_bag == label])
        for label in (True, False)
    )
    auc = np.mean(
        [
            np.searchsorted(negative_scores, positive_scores, side)
            for side in ("left", "right")
        ]
    ) / len(negative_scores)
    assert auc >= 0.65 and positive_scores.max() <= 1
    assert mean(row.bag_probability for row in rows) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )
    assert medium.published("checked_bag_model", "quality")[
        0
    ].area_under_roc == pytest.approx(auc)


def test_held_out_labels_do_not_affect_predictions(medium):
    db = medium.db
    is_held_out = expr("flight_id % 5 = 0")
    perturbed_db = db.replace(
        tickets=db.tickets.withColumn(
            "price", when(is_held_out, 7).otherwise(col("price"))
        ),
        baggage=db.baggage.join(
            db.tickets.where(is_held_out).selectExpr("id AS ticket_id"),
            "ticket_id",
            "left_anti",
        ),
    )
    for train in (fare_estimates, checked_bag_model):
        predictions = {
            row.ticket_id: row[-1]
            for row in collect_rows(train(perturbed_db).predictions)
        }
        assert predictions == {
            row.ticket_id: row[-1] for row in medium.run(train.__name__)
        }


def test_forecast_beats_average_load_factor_baseline(medium):
    train_flights = medium.sql(f"{FORECAST_FLIGHTS} AND departure_time < '2025-10-01'")
    avg_load_factor = sum(flight.sold for flight in train_flights) / sum(
        flight.capacity for flight in train_flights
    )
    rows = medium.run("flight_demand_forecast")
    mae = mean(abs(row.tickets_sold - row.forecast_tickets) for row in rows)
    baseline_mae = mean(
        abs(row.tickets_sold - avg_load_factor * row.capacity) for row in rows
    )
    assert mae <= 0.9 * baseline_mae
    assert medium.published("flight_demand_forecast", "quality") == [
        pytest.approx((len(rows), mae, baseline_mae))
    ]


def test_passenger_clusters_are_compact_and_converged(medium):
    rows = medium.run("passenger_segments")
    features = np.array(
        [(row.mean_log_price, row.bag_share, math.log(row.n_tickets)) for row in rows]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments
    ).mean() >= 0.95
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()
    saved_centroids = sorted(medium.published("passenger_segments", "centres"))
    assert np.array([row.centre for row in saved_centroids]) == pytest.approx(
        centroids, abs=0.05
    )
    assert saved_centroids[0].trait_means == pytest.approx(features.mean(axis=0))


def get_train_test_destinations(data) -> tuple[dict[int, set], dict[int, set]]:
    """Return the training and held-out destinations, each keyed by passenger ID."""
    splits = defaultdict(set), defaultdict(set)
    for passenger_id, airport_id, is_held_out in data.sql(
        """
        SELECT passenger_id, arrival_airport, t.id % 5 = 0 FROM tickets t JOIN flights f ON f.id = flight_id
        WHERE passenger_id IN (SELECT id FROM passengers) AND arrival_airport IN (SELECT id FROM airports)"""
    ):
        splits[is_held_out][passenger_id].add(airport_id)
    return splits


@pytest.mark.parametrize("name", ["medium", "awkward", "empty"])
def test_recommends_up_to_five_unvisited_destinations_per_passenger(request, name):
    data = request.getfixturevalue(name)
    train_destinations, _ = get_train_test_destinations(data)
    candidates = set().union(*train_destinations.values())
    recommendations = defaultdict(list)
    for row in sorted(data.run("destination_recommendations")):
        recommendations[row.passenger_id].append(row)
    assert recommendations.keys() <= train_destinations.keys()
    for passenger_id, visited in train_destinations.items():
        passenger_rows, expected_count = recommendations[passenger_id], min(
            5, len(candidates - visited)
        )
        assert [row.position for row in passenger_rows] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({row.airport_id for row in passenger_rows} & (candidates - visited))
            == expected_count
        )
        assert [row.score for row in passenger_rows] == sorted(
            (row.score for row in passenger_rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(medium):
    train_destinations, test_destinations = get_train_test_destinations(medium)
    visitor_counts = Counter(
        airport_id for visited in train_destinations.values() for airport_id in visited
    )
    popular_airports = sorted(
        visitor_counts, key=lambda airport_id: (-visitor_counts[airport_id], airport_id)
    )
    baseline_hits = sum(
        len(
            test_destinations[passenger_id]
            & {*[a for a in popular_airports if a not in visited][:5]}
        )
        for passenger_id, visited in train_destinations.items()
    )
    hits = sum(
        row.airport_id in test_destinations[row.passenger_id]
        for row in medium.run("destination_recommendations")
    )
    assert hits > baseline_hits
    assert medium.published("destination_recommendations", "quality") == [
        (hits, baseline_hits)
    ]


def test_held_out_tickets_do_not_affect_recommendations(medium):
    train_db = medium.db.replace(tickets=medium.db.tickets.where("id % 5 <> 0"))
    recommendations = collect_rows(destination_recommendations(train_db).suggestions)
    assert_same_rows(recommendations, medium.run("destination_recommendations"))


def make_validation_split(df: DataFrame, key: str) -> DataFrame:
    """Return only the training rows, with keys shifted so that a quarter of them are held out for validation."""
    return df.where(f"{key} % 5 <> 0").withColumn(key, col(key) + 1)


def test_ticket_models_meet_thresholds_on_validation_split(medium):
    db = medium.db
    db = db.replace(
        flights=make_validation_split(db.flights, "id"),
        tickets=make_validation_split(db.tickets, "flight_id"),
    )
    fare_metrics, bag_metrics = (
        train(db).quality.first() for train in (fare_estimates, checked_bag_model)
    )
    assert fare_metrics.median_error <= 0.7 * fare_metrics.baseline_median_error
    assert bag_metrics.area_under_roc >= 0.65
    assert bag_metrics.mean_probability == pytest.approx(
        bag_metrics.share_with_bags, abs=0.05
    )


def test_forecast_beats_baseline_on_time_based_validation_split(medium):
    db = medium.db.replace(
        flights=medium.db.flights.where("departure_time < '2025-10-01'")
    )
    metrics = flight_demand_forecast(db, datetime(2025, 8, 1)).quality.first()
    assert metrics.mean_error <= 0.9 * metrics.baseline_mean_error


def test_recommendations_beat_baseline_on_validation_split(medium):
    db = medium.db.replace(tickets=make_validation_split(medium.db.tickets, "id"))
    metrics = destination_recommendations(db).quality.first()
    assert metrics.hits > metrics.baseline_hits
