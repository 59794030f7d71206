-- Files delivered more than once under the same name on the same side (DuckDB).
WITH named AS (SELECT file_id, side, lower(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name, delivered_at FROM extract_files),
ranked AS (
    SELECT file_id, side, name, count(*) OVER (PARTITION BY side, name) AS n_copies,
           row_number() OVER (PARTITION BY side, name ORDER BY delivered_at ASC NULLS LAST, file_id) AS copy_rank
    FROM named
)
SELECT file_id, side, name, n_copies::BIGINT AS n_copies, copy_rank::INT AS copy_rank FROM ranked WHERE n_copies > 1
