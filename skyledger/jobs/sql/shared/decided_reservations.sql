-- Each flight's reservation requests, decided one after another.
WITH RECURSIVE queue AS (
    SELECT r.*, f.capacity, try_cast(round(price, 2) AS DECIMAL(10, 2)) AS rounded,
           coalesce(length(seat_number) <= 10 AND rounded IS NOT NULL AND (flight_id IS NULL OR f.id IS NOT NULL)
                    AND (passenger_id IS NULL OR passenger_id IN (SELECT id FROM passengers)), false) AS valid,
           row_number() OVER (PARTITION BY flight_id ORDER BY request_seq) AS turn
    FROM (SELECT DISTINCT * FROM app_requests WHERE kind = 'reserve') r
    LEFT JOIN counted_flights f ON f.id = r.flight_id
), state(flight_id, turn, status, seats) AS (
    SELECT flight_id, 0::BIGINT, NULL::VARCHAR,
           coalesce((SELECT list(t.seat_number) FROM tickets t WHERE t.flight_id = q.flight_id), [])
    FROM queue q WHERE turn = 1
    UNION ALL
    SELECT q.flight_id, q.turn,
           CASE WHEN len(seats) >= capacity THEN 'PLANE_FULL'
                WHEN list_contains(seats, seat_number) THEN 'SEAT_TAKEN'
                WHEN valid THEN 'ACCEPTED' ELSE 'INVALID' END AS verdict,
           if(verdict = 'ACCEPTED' AND q.flight_id IS NOT NULL, list_append(seats, seat_number), seats)
    FROM state s JOIN queue q ON q.flight_id IS NOT DISTINCT FROM s.flight_id AND q.turn = s.turn + 1
)
SELECT request_seq, q.flight_id, passenger_id, seat_number, status,
       if(status = 'ACCEPTED', (SELECT coalesce(max(id), 0) FROM tickets)
          + row_number() OVER (PARTITION BY status ORDER BY request_seq), NULL) AS ticket_id,
       if(status = 'ACCEPTED', rounded, NULL) AS ticket_price
FROM state s JOIN queue q ON q.flight_id IS NOT DISTINCT FROM s.flight_id AND q.turn = s.turn
