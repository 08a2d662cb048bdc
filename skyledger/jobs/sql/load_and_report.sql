WITH loaded AS (SELECT * FROM judged_records ANTI JOIN whole_file_faults USING (delivery_id, table_name))
SELECT f.row_id AS flight_id, f.field['flight_number'] AS flight_number, d.field['name'] AS departure_airport,
       a.field['name'] AS arrival_airport, l.field['name'] AS airline,
       (SELECT count(*) FROM loaded t WHERE t.field['flight_id']::BIGINT = f.row_id) AS occupied_seats
FROM loaded f
JOIN loaded d ON d.table_name = 'airports' AND d.row_id = f.field['departure_airport']::BIGINT
JOIN loaded a ON a.table_name = 'airports' AND a.row_id = f.field['arrival_airport']::BIGINT
JOIN loaded l ON l.table_name = 'airlines' AND l.row_id = f.field['airline_id']::BIGINT
