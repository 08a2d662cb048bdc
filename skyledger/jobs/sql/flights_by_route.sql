SELECT id AS flight_id, * EXCLUDE (id, tickets_sold, availability, departure_id, arrival_id)
FROM offered_flights SEMI JOIN resolved_searches USING (departure_id, arrival_id)
