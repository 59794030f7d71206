-- Per file: UTF-8 when every line is valid UTF-8, else ISO-8859-1 (DuckDB).
WITH distinct_lines AS (
    SELECT file_id, line_no, min(raw) AS raw, min(loaded_at) AS loaded_at
    FROM extract_lines GROUP BY file_id, line_no
),
file_encoding AS (
    SELECT file_id, bool_and(try(decode(raw)) IS NOT NULL) AS utf8, min(line_no) AS first_line_no
    FROM distinct_lines GROUP BY file_id
)
SELECT d.file_id,
       CASE WHEN bool_and(try(decode(d.raw)) IS NOT NULL) THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE try(decode(d.raw)) IS NULL)::BIGINT AS n_invalid_lines,
       bool_or(d.line_no = e.first_line_no AND starts_with(hex(d.raw), 'EFBBBF')) AS has_bom
FROM distinct_lines d JOIN file_encoding e USING (file_id)
GROUP BY d.file_id
