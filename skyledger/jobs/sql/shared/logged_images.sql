-- The audit entries that have an image, with the id of their row.
SELECT *, coalesce(new_image ->> 'id', old_image ->> 'id')::BIGINT AS row_id
FROM (
    SELECT *, if(json_type(try_cast(old_values AS JSON), '$.id') LIKE '%BIGINT', old_values, NULL) AS old_image,
              if(json_type(try_cast(new_values AS JSON), '$.id') LIKE '%BIGINT', new_values, NULL) AS new_image
    FROM audit_log
)
WHERE old_image IS NOT NULL OR new_image IS NOT NULL
