WITH usable AS (SELECT * FROM flights WHERE arrival_time > departure_time)
SELECT a.id AS flight_id, b.arrival_airport AS destination, a.arrival_airport AS via_airport,
       b.id AS connected_flight_id,
       (epoch_us(b.departure_time) - epoch_us(a.arrival_time)) // 1000000 AS layover_seconds
FROM usable a JOIN usable b ON b.departure_airport = a.arrival_airport AND b.arrival_airport <> a.departure_airport
WHERE b.departure_time BETWEEN a.arrival_time + INTERVAL 45 MINUTE AND a.arrival_time + INTERVAL 4 HOUR
QUALIFY row_number() OVER (PARTITION BY a.id, b.arrival_airport ORDER BY b.departure_time, b.id) = 1
