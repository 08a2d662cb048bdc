-- One row per field of a well-formed record, with the rule that it breaks, if any.
SELECT *, if(kind = 'bigint' AND rule IS NULL, try_cast(bare AS BIGINT), NULL) AS number
FROM (
    SELECT record_id, delivery_id, table_name, column_name, kind, parent,
           if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), nullif(piece, '')) AS value,
           trim(value, ' ') AS bare,
           CASE WHEN value IS NULL THEN if(required, 'not_null', NULL)
                WHEN kind = 'text' THEN if(length(value) > bound, 'length', NULL)
                WHEN kind = 'timestamp' THEN
                    if(regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                       AND year(try_cast(bare AS TIMESTAMP)) >= 1, NULL, 'type')
                WHEN NOT regexp_full_match(bare, if(kind = 'decimal', '[+-]?\d+(\.\d+)?', '[+-]?\d+')) THEN 'type'
                WHEN kind = 'decimal' THEN if(abs(try_cast(bare AS DECIMAL(38, 2))) < bound, NULL, 'range')
                WHEN kind = 'int' THEN if(try_cast(bare AS INTEGER) IS NULL, 'range', NULL)
                ELSE if(try_cast(bare AS BIGINT) IS NULL, 'range', NULL) END AS rule
    FROM (SELECT *, pieces[place] AS piece FROM split_records JOIN csv_layouts USING (table_name) WHERE NOT malformed)
)
