-- The data records, cut into fields that still have their quotes.
SELECT *, array_to_string(pieces, ',') IS DISTINCT FROM raw_text OR len(pieces) <> width AS malformed
FROM (SELECT *, regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces FROM csv_records)
JOIN (SELECT table_name, count(*) AS width FROM csv_layouts GROUP BY table_name) USING (table_name)
WHERE line_no <> 1
