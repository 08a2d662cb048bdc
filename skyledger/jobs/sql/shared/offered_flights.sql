-- The flights whose plane, airline and airports are all known.
SELECT f.id, f.plane_id, f.flight_number, f.airline_id, p.capacity AS plane_capacity, p.model AS plane_name,
       l.name AS airline_name, d.name AS departure_airport, d.city AS departure_city,
       a.name AS arrival_airport, a.city AS arrival_city, f.sold AS tickets_sold,
       if(f.sold < p.capacity, 'Available', 'Full') AS availability, d.id AS departure_id, a.id AS arrival_id
FROM counted_flights f, planes p, airlines l, airports d, airports a
WHERE p.id = f.plane_id AND l.id = f.airline_id AND d.id = f.departure_airport AND a.id = f.arrival_airport
