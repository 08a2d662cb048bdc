SELECT row_id AS id, field['flight_id']::BIGINT AS flight_id, field['passenger_id']::BIGINT AS passenger_id,
       field['seat_number'] AS seat_number, field['price']::DECIMAL(10, 2) AS price, record_id
FROM judged_records WHERE table_name = 'tickets' AND own_status IS NULL
