SELECT id AS flight_id, * EXCLUDE (id, tickets_sold, availability, departure_id, arrival_id) FROM offered_flights
WHERE flight_number <> '' AND flight_number IN (SELECT flight_number FROM app_requests WHERE kind = 'search')
