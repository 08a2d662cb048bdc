SELECT ticket_id, new_row IS NOT NULL AS present, new_row.flight_id, new_row.passenger_id, new_row.seat_number,
       new_row.price, count(*) FILTER (applied) OVER ticket AS n_applied,
       count(*) FILTER (NOT applied) OVER ticket AS n_skipped
FROM ticket_steps WINDOW ticket AS (PARTITION BY ticket_id) QUALIFY turn = max(turn) OVER ticket
