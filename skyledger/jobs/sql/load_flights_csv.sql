SELECT field['plane_id']::BIGINT AS plane_id, row_id AS id, field['flight_number'] AS flight_number,
       field['airline_id']::BIGINT AS airline_id, field['departure_airport']::BIGINT AS departure_airport,
       field['arrival_airport']::BIGINT AS arrival_airport, trim(field['departure_time'])::TIMESTAMP AS departure_time,
       trim(field['arrival_time'])::TIMESTAMP AS arrival_time
FROM judged_records WHERE table_name = 'flights' AND row_id IS NOT NULL
