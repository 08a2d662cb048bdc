SELECT * FROM (
    SELECT flight_number,
           (SELECT name FROM airports WHERE airports.id = f.departure_airport) AS departure_airport,
           (SELECT name FROM airports WHERE airports.id = f.arrival_airport) AS arrival_airport,
           (SELECT name FROM airlines WHERE airlines.id = f.airline_id) AS airline
    FROM flights f
)
WHERE COLUMNS(*) IS NOT NULL
