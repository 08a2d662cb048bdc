-- Each airport's changes one after another, with the row before and after each.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY change_seq) AS turn,
           coalesce(length(name) <= 100 AND length(city) <= 100 AND length(country) <= 100, false) AS writable,
           NOT EXISTS (FROM flights WHERE airport_id IN (departure_airport, arrival_airport)) AS deletable,
           if(operation = 'DELETE', NULL, {id: airport_id, name: name, city: city, country: country}) AS wanted
    FROM (SELECT DISTINCT * FROM row_changes WHERE table_name = 'airports' AND airport_id IS NOT NULL)
), state(airport_id, turn, applied, old_row, new_row) AS (
    SELECT airport_id, 0::BIGINT, false, wanted, if(a.id IS NULL, NULL, a)
    FROM queue LEFT JOIN airports a ON a.id = airport_id WHERE turn = 1
    UNION ALL
    SELECT q.airport_id, q.turn,
           CASE operation WHEN 'INSERT' THEN writable AND s.new_row IS NULL
                          WHEN 'UPDATE' THEN writable AND s.new_row IS NOT NULL
                          WHEN 'DELETE' THEN deletable AND s.new_row IS NOT NULL ELSE false END AS works,
           s.new_row, if(works, wanted, s.new_row)
    FROM state s JOIN queue q ON q.airport_id = s.airport_id AND q.turn = s.turn + 1
)
SELECT * FROM state JOIN queue USING (airport_id, turn)
