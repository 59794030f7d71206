-- Export time stamped in each file name, delivery time and the delay (DuckDB).
WITH stamped AS (
    SELECT file_id, delivered_at,
           CASE WHEN regexp_matches(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[^_]*_([0-9]{8})_([0-9]{4})\.[A-Za-z0-9]+$')
                THEN try_strptime(regexp_extract(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[^_]*_([0-9]{8})_([0-9]{4})\.[A-Za-z0-9]+$', 1)
                                  || regexp_extract(regexp_replace(file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[^_]*_([0-9]{8})_([0-9]{4})\.[A-Za-z0-9]+$', 2), '%Y%m%d%H%M')
                     AT TIME ZONE 'UTC' END AS stamped_at
    FROM extract_files
)
SELECT file_id, stamped_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(stamped_at)) / 3600000000.0 AS lag_hours,
       (epoch_us(delivered_at) - epoch_us(stamped_at)) / 3600000000.0 > 24 AS late
FROM stamped
