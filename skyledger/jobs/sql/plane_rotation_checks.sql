SELECT id AS flight_id, plane_id, lag(id) OVER tour AS previous_flight_id,
       (epoch_us(departure_time) - epoch_us(lag(arrival_time) OVER tour)) // 1000000 AS ground_seconds,
       coalesce(max(arrival_time) OVER (tour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > departure_time, false)
           AS double_assigned,
       coalesce(lag(arrival_airport) OVER tour <> departure_airport, false) AS wrong_airport
FROM flights WHERE plane_id IS NOT NULL AND arrival_time > departure_time
WINDOW tour AS (PARTITION BY plane_id ORDER BY departure_time, id)
