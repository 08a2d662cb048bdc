-- Each search request with each flight that it finds.
SELECT s.request_seq, s.asked_number, s.asked_departure, s.asked_arrival, f.*
FROM resolved_searches s JOIN offered_flights f ON f.departure_id = s.departure_id AND f.arrival_id = s.arrival_id
WHERE outcome = 'ROUTE'
UNION ALL
SELECT s.request_seq, s.asked_number, s.asked_departure, s.asked_arrival, f.*
FROM resolved_searches s JOIN offered_flights f ON f.flight_number = s.asked_number
WHERE outcome = 'NUMBER'
