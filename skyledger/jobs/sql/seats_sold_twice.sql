SELECT flight_id, seat_number, count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
       min(id) AS first_ticket_id, max(id) AS last_ticket_id
FROM tickets WHERE flight_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
