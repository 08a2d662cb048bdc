SELECT * EXCLUDE (tickets_sold, availability, departure_id, arrival_id) FROM offered_flights
