-- Every flight with its capacity, tickets and revenue.
SELECT f.*, p.capacity,
       (SELECT count(*) FROM tickets t WHERE t.flight_id = f.id) AS sold,
       (SELECT coalesce(sum(price), 0) FROM tickets t WHERE t.flight_id = f.id) AS revenue
FROM flights f LEFT JOIN planes p ON p.id = f.plane_id
