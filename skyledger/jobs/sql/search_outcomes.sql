SELECT s.request_seq, s.departure_id, s.arrival_id, s.outcome, count(h.id) AS n_flights,
       count(*) FILTER (h.availability = 'Available') AS n_available
FROM resolved_searches s LEFT JOIN search_hits h ON h.request_seq = s.request_seq
GROUP BY ALL
