-- Declared size against bytes loaded as lines, per file (DuckDB).
WITH distinct_lines AS (SELECT file_id, line_no, min(octet_length(raw)) AS len FROM extract_lines GROUP BY 1, 2),
loaded AS (SELECT file_id, sum(len + 1) AS loaded_bytes, count(*) AS n_lines FROM distinct_lines GROUP BY 1)
SELECT f.file_id, f.size_bytes, coalesce(l.loaded_bytes, 0)::BIGINT AS loaded_bytes,
       coalesce(l.n_lines, 0)::BIGINT AS n_lines, coalesce(l.loaded_bytes, 0) = f.size_bytes AS consistent
FROM extract_files f LEFT JOIN loaded l USING (file_id)
