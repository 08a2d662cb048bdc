-- Each ticket's changes one after another, with the row before and after each.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY change_seq) AS turn,
           coalesce(length(seat_number) <= 10 AND price IS NOT NULL
                    AND (flight_id IS NULL OR flight_id IN (SELECT id FROM flights))
                    AND (passenger_id IS NULL OR passenger_id IN (SELECT id FROM passengers)), false) AS writable,
           NOT EXISTS (FROM baggage b WHERE b.ticket_id = c.ticket_id) AS deletable,
           if(operation = 'DELETE', NULL, {id: ticket_id, flight_id: flight_id, passenger_id: passenger_id,
                                           seat_number: seat_number, price: price}) AS wanted
    FROM (SELECT DISTINCT * FROM row_changes WHERE table_name = 'tickets' AND ticket_id IS NOT NULL) c
), state(ticket_id, turn, applied, old_row, new_row) AS (
    SELECT ticket_id, 0::BIGINT, false, wanted, if(t.id IS NULL, NULL, t)
    FROM queue LEFT JOIN tickets t ON t.id = ticket_id WHERE turn = 1
    UNION ALL
    SELECT q.ticket_id, q.turn,
           CASE operation WHEN 'INSERT' THEN writable AND s.new_row IS NULL
                          WHEN 'UPDATE' THEN writable AND s.new_row IS NOT NULL
                          WHEN 'DELETE' THEN deletable AND s.new_row IS NOT NULL ELSE false END AS works,
           s.new_row, if(works, wanted, s.new_row)
    FROM state s JOIN queue q ON q.ticket_id = s.ticket_id AND q.turn = s.turn + 1
)
SELECT * FROM state JOIN queue USING (ticket_id, turn)
