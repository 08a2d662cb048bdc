SELECT DISTINCT request_seq, flight_id, seat_number,
       EXISTS (FROM tickets t WHERE t.flight_id = r.flight_id AND t.seat_number = r.seat_number) AS seat_reserved
FROM app_requests r WHERE kind = 'reserve'
