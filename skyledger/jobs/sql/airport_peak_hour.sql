SELECT s.airport_id, s.moment AS peak_start,
       count(*) FILTER (m.moment >= s.moment AND m.moment < s.moment + INTERVAL 1 HOUR) AS peak_movements,
       count(*) AS total_movements
FROM (SELECT DISTINCT airport_id, moment FROM airport_movements) s JOIN airport_movements m USING (airport_id)
GROUP BY s.airport_id, s.moment
QUALIFY row_number() OVER (PARTITION BY s.airport_id ORDER BY peak_movements DESC, peak_start) = 1
