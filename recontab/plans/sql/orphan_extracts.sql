-- Extracts with no counterpart of the same table and stamp date on the other side (DuckDB).
WITH keyed AS (
    SELECT file_id, side, lower(CASE WHEN strpos(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '_') > 0 THEN split_part(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '_', 1) ELSE regexp_replace(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.[^.]*$', '') END) AS table_name,
           nullif(regexp_extract(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[^_]*_([0-9]{8})([_.]|$)', 1), '') AS stamp_date
    FROM extract_files
)
SELECT a.file_id, a.side, a.table_name, a.stamp_date FROM keyed a
WHERE a.stamp_date IS NULL OR NOT EXISTS (
    SELECT 1 FROM keyed b WHERE b.side <> a.side AND b.table_name = a.table_name AND b.stamp_date = a.stamp_date)
