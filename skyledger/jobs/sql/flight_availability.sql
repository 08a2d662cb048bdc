SELECT * EXCLUDE (departure_id, arrival_id) FROM offered_flights
