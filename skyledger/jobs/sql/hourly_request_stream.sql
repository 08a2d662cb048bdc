SELECT date_trunc('hour', requested_at) AS hour_start, kind, count(DISTINCT request_seq) AS n_requests,
       count(DISTINCT passenger_id) AS n_passengers
FROM app_requests WHERE requested_at IS NOT NULL GROUP BY ALL
