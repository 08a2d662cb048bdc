SELECT airline_id, row_number() OVER (
           PARTITION BY airline_id ORDER BY count(t.id) DESC, departure_airport, arrival_airport)::INTEGER AS position,
       departure_airport, arrival_airport, count(DISTINCT f.id) AS n_flights, count(t.id) AS n_tickets,
       count(DISTINCT passenger_id) AS n_passengers, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM flights f JOIN known_routes ON origin = departure_airport AND destination = arrival_airport
LEFT JOIN tickets t ON t.flight_id = f.id
WHERE airline_id IN (SELECT id FROM airlines)
GROUP BY airline_id, departure_airport, arrival_airport QUALIFY position <= 3
