WITH bookable AS (
    SELECT * FROM flights WHERE arrival_time > departure_time AND departure_airport <> arrival_airport
    AND id IN (SELECT id FROM offered_flights WHERE availability = 'Available')
)
SELECT a.departure_airport AS origin, b.arrival_airport AS destination, a.arrival_airport AS via_airport,
       a.id AS first_flight_id, b.id AS second_flight_id,
       (epoch_us(b.arrival_time) - epoch_us(a.departure_time)) // 1000000 AS total_seconds
FROM bookable a JOIN bookable b ON b.departure_airport = a.arrival_airport AND b.arrival_airport <> a.departure_airport
WHERE b.departure_time BETWEEN a.arrival_time + INTERVAL 45 MINUTE AND a.arrival_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY origin, destination
                           ORDER BY epoch_us(b.arrival_time) - epoch_us(a.departure_time), a.id, b.id) = 1
