-- First occurrence of each exact line text per file (DuckDB).
WITH distinct_lines AS (
    SELECT file_id, line_no, min(raw) AS raw, min(loaded_at) AS loaded_at
    FROM extract_lines GROUP BY file_id, line_no
),
file_encoding AS (
    SELECT file_id, bool_and(try(decode(raw)) IS NOT NULL) AS utf8, min(line_no) AS first_line_no
    FROM distinct_lines GROUP BY file_id
),
decoded AS (
    SELECT d.file_id, d.line_no,
           CASE WHEN e.utf8 THEN try(decode(d.raw)) ELSE array_to_string(list_transform(range(0, octet_length(d.raw)), lambda i: chr(('0x' || substr(hex(d.raw), (2 * i + 1)::INT, 2))::INT)), '') END AS text0,
           e.utf8, d.line_no = e.first_line_no AS is_first
    FROM distinct_lines d JOIN file_encoding e USING (file_id)
),
lines AS (
    SELECT file_id, line_no,
           regexp_replace(CASE WHEN utf8 AND is_first THEN regexp_replace(text0, '^\x{FEFF}', '') ELSE text0 END,
                          '\r$', '') AS line
    FROM decoded
)
SELECT file_id, min(line_no) AS line_no, line FROM lines GROUP BY file_id, line
