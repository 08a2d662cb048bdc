WITH first_since AS (
    SELECT * FROM logged_images WHERE table_name = 'tickets' AND operation_time >= TIMESTAMP '2025-04-01'
    QUALIFY id = min(id) OVER (PARTITION BY row_id)
)
SELECT * FROM tickets WHERE id NOT IN (SELECT row_id FROM first_since)
UNION ALL
SELECT row_id, try_cast(old_image ->> 'flight_id' AS BIGINT), try_cast(old_image ->> 'passenger_id' AS BIGINT),
       old_image ->> 'seat_number', try_cast(old_image ->> 'price' AS DECIMAL(10, 2))
FROM first_since WHERE old_image IS NOT NULL
