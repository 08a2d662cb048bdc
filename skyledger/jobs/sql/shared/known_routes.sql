-- The ordered pairs of known airports that some flight links.
SELECT DISTINCT departure_airport AS origin, arrival_airport AS destination FROM flights
WHERE departure_airport IN (SELECT id FROM airports) AND arrival_airport IN (SELECT id FROM airports)
