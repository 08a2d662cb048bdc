SELECT DISTINCT request_seq, flight_id,
       (SELECT count(*) FROM tickets t WHERE t.flight_id = r.flight_id) AS occupied_seats
FROM app_requests r WHERE kind IN ('book', 'reserve')
