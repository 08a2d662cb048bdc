WITH flagged AS (
    SELECT *, coalesce(lag(arrival_airport) OVER travel = departure_airport AND departure_time
               BETWEEN lag(arrival_time) OVER travel AND lag(arrival_time) OVER travel + INTERVAL 24 HOUR, false)
           AS continues
    FROM passenger_legs WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
    WINDOW travel AS (PARTITION BY passenger_id ORDER BY departure_time, id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY passenger_id ORDER BY departure_time, id) AS journey_no
    FROM flagged
)
SELECT passenger_id, journey_no, count(*) AS n_legs, first(departure_airport ORDER BY departure_time) AS origin,
       last(arrival_airport ORDER BY departure_time) AS destination, min(departure_time) AS started_at,
       last(arrival_time ORDER BY departure_time) AS ended_at
FROM numbered GROUP BY ALL
