-- Each passenger's flights that land after they leave.
SELECT DISTINCT t.passenger_id, f.*
FROM tickets t JOIN flights f ON f.id = t.flight_id
WHERE t.passenger_id IS NOT NULL AND f.arrival_time > f.departure_time
