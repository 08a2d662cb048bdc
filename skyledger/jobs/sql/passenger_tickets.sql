SELECT t.id AS ticket_id, t.passenger_id, p.first_name, p.last_name, p.email, t.seat_number, t.price, f.flight_number,
       f.plane_name, f.airline_name, f.departure_airport, f.departure_city, f.arrival_airport, f.arrival_city
FROM tickets t JOIN offered_flights f ON f.id = t.flight_id LEFT JOIN passengers p ON p.id = t.passenger_id
WHERE t.passenger_id IS NOT NULL
