-- Per file, lines landing more than a day after its first line (DuckDB).
WITH distinct_lines AS (SELECT file_id, line_no, min(loaded_at) AS loaded_at FROM extract_lines GROUP BY 1, 2),
firsts AS (SELECT file_id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded FROM distinct_lines GROUP BY 1)
SELECT d.file_id, f.first_loaded, f.last_loaded, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE d.loaded_at > f.first_loaded + INTERVAL 24 HOURS)::BIGINT AS n_late
FROM distinct_lines d JOIN firsts f USING (file_id)
GROUP BY d.file_id, f.first_loaded, f.last_loaded
