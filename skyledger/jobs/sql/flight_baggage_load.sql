SELECT f.id AS flight_id, count(DISTINCT t.id) AS n_tickets, count(DISTINCT b.ticket_id) AS tickets_with_bags,
       count(b.id) AS n_bags, count(*) FILTER (weight > 30) AS heavy_bags,
       coalesce(sum(weight), 0)::DECIMAL(15, 2) AS total_weight, max(weight) AS max_weight
FROM flights f LEFT JOIN tickets t ON t.flight_id = f.id LEFT JOIN baggage b ON b.ticket_id = t.id
GROUP BY f.id
