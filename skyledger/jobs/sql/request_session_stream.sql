WITH flagged AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY passenger_id ORDER BY requested_at)
                             + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM app_requests WHERE passenger_id IS NOT NULL AND requested_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY passenger_id ORDER BY requested_at) AS visit FROM flagged
)
SELECT passenger_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (kind = 'search') AS n_searches, count(*) FILTER (kind IN ('book', 'reserve')) AS n_bookings
FROM numbered GROUP BY passenger_id, visit
