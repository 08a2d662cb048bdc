SELECT a.passenger_id, a.id AS flight_id, count(*) AS n_overlaps
FROM passenger_legs a JOIN passenger_legs b ON a.passenger_id = b.passenger_id AND a.id <> b.id
WHERE a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
GROUP BY ALL
