SELECT t.id AS ticket_id, flight_id, f.departure_time::DATE AS departure_date,
       row_number() OVER (PARTITION BY flight_id ORDER BY
           if(regexp_full_match(seat_number, '\d{1,3}[A-Z]'), lpad(seat_number, 5, '0'), '1' || seat_number), t.id)
           AS line,
       seat_number, p.first_name, p.last_name,
       (SELECT count(*) FROM baggage b WHERE b.ticket_id = t.id) AS n_bags,
       (SELECT coalesce(sum(weight), 0) FROM baggage b WHERE b.ticket_id = t.id)::DECIMAL(15, 2) AS bag_weight
FROM tickets t JOIN flights f ON f.id = t.flight_id LEFT JOIN passengers p ON p.id = t.passenger_id
