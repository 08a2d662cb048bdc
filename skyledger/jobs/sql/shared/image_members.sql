-- The non-null members of every logged image and stored row. `meaning` is equal for equal values.
SELECT table_name, holder, side, member, json_type(image, member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
       image ->> member AS spelling,
       if(is_number, try_cast(spelling AS DECIMAL(38, 10))::VARCHAR, json_type(image, member) || spelling) AS meaning
FROM (
    SELECT *, unnest(json_keys(image)) AS member
    FROM (SELECT table_name, id AS holder, 'old' AS side, old_image AS image FROM logged_images
          UNION ALL SELECT table_name, id, 'new', new_image FROM logged_images
          UNION ALL SELECT 'airports', id, 'stored', to_json(a) FROM airports a
          UNION ALL SELECT 'passengers', id, 'stored', to_json(p) FROM passengers p
          UNION ALL SELECT 'tickets', id, 'stored', to_json(t) FROM tickets t)
)
WHERE spelling IS NOT NULL
