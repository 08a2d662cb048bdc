SELECT id AS flight_id, sold AS occupied_seats, capacity FROM counted_flights
