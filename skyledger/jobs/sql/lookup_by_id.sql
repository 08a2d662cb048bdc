SELECT DISTINCT request_seq, kind, if(kind = 'home', passenger_id, flight_id) AS row_id,
       coalesce(p.id, f.id) IS NOT NULL AS found,
       p.first_name, p.last_name, p.email, f.flight_number, f.plane_id, f.departure_time
FROM app_requests r
LEFT JOIN passengers p ON p.id = if(kind = 'home', passenger_id, NULL)
LEFT JOIN flights f ON f.id = if(kind = 'book', flight_id, NULL)
WHERE kind IN ('home', 'book')
