WITH trips AS (
    SELECT t.*, f.airline_id, f.arrival_airport, f.departure_time,
           (SELECT count(*) FROM baggage WHERE ticket_id = t.id) AS bags,
           count(f.arrival_airport) OVER (PARTITION BY t.passenger_id, f.arrival_airport) AS visits
    FROM tickets t LEFT JOIN flights f ON f.id = t.flight_id
)
SELECT p.id AS passenger_id, count(t.id) AS n_tickets, coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_spent,
       coalesce(sum(bags), 0)::BIGINT AS n_bags, count(DISTINCT airline_id) AS n_airlines,
       min(departure_time) AS first_departure, max(departure_time) AS last_departure,
       first(arrival_airport ORDER BY visits DESC, arrival_airport) AS top_destination
FROM passengers p LEFT JOIN trips t ON t.passenger_id = p.id GROUP BY p.id
