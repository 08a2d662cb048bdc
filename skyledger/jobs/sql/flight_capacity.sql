SELECT id AS flight_id, capacity FROM counted_flights WHERE capacity IS NOT NULL
