SELECT name, row_number() OVER (ORDER BY name) AS position
FROM (SELECT DISTINCT name FROM airports a
      WHERE EXISTS (FROM flights WHERE a.id IN (departure_airport, arrival_airport)))
