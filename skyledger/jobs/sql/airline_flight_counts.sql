SELECT *, row_number() OVER (ORDER BY total_flights, name) AS position
FROM (SELECT name, sum((SELECT count(*) FROM flights WHERE airline_id = airlines.id))::BIGINT AS total_flights
      FROM airlines GROUP BY name)
WHERE total_flights > 5
