SELECT s.departure_id AS departure_airport, s.arrival_id AS arrival_airport,
       count(DISTINCT s.request_seq) AS n_searches, count(DISTINCT s.passenger_id) AS n_passengers,
       count(DISTINCT h.id) AS n_flights, if(n_flights = 0, 'NO_FLIGHT', 'ALL_FULL') AS reason
FROM resolved_searches s LEFT JOIN search_hits h ON h.request_seq = s.request_seq
WHERE s.outcome = 'ROUTE'
GROUP BY s.departure_id, s.arrival_id HAVING count(*) FILTER (h.availability = 'Available') = 0
