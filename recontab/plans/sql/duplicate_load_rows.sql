-- Files whose lines table repeats a (file, line number) (DuckDB).
SELECT file_id, count(*)::BIGINT AS n_rows, count(DISTINCT line_no)::BIGINT AS n_distinct,
       (count(*) - count(DISTINCT line_no))::BIGINT AS n_repeated
FROM extract_lines GROUP BY file_id HAVING count(*) > count(DISTINCT line_no)
