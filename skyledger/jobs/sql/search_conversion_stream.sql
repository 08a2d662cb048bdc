SELECT b.request_seq, b.passenger_id, s.request_seq AS search_seq,
       (epoch_us(b.requested_at) - epoch_us(s.requested_at)) // 1000000 AS wait_seconds
FROM app_requests b
LEFT JOIN app_requests s ON s.kind = 'search' AND s.passenger_id = b.passenger_id
    AND s.requested_at BETWEEN b.requested_at - INTERVAL 30 MINUTE AND b.requested_at
WHERE b.kind = 'book'
QUALIFY row_number() OVER (PARTITION BY b.request_seq ORDER BY s.requested_at DESC, s.request_seq DESC) = 1
