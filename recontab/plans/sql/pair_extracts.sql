-- Per request: the one non-empty source and target file whose name starts with the prefix.
SELECT request_id,
       CASE WHEN nl = 1 THEN 'ok' WHEN nl = 0 THEN 'missing' ELSE 'ambiguous' END AS left_status,
       CASE WHEN nr = 1 THEN 'ok' WHEN nr = 0 THEN 'missing' ELSE 'ambiguous' END AS right_status,
       CASE WHEN nl = 1 THEN lid END AS left_file_id,
       CASE WHEN nr = 1 THEN rid END AS right_file_id
FROM (SELECT r.request_id,
             count(DISTINCT l.file_id) AS nl, min(l.file_id) AS lid,
             count(DISTINCT t.file_id) AS nr, min(t.file_id) AS rid
      FROM (SELECT request_id,
                   nullif(lower(regexp_replace(table_prefix, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS prefix
            FROM reconcile_requests) r
      LEFT JOIN extract_files l ON l.side = 'source' AND l.size_bytes > 0
                               AND starts_with(lower(l.file_name), r.prefix)
      LEFT JOIN extract_files t ON t.side = 'target' AND t.size_bytes > 0
                               AND starts_with(lower(t.file_name), r.prefix)
      GROUP BY r.request_id)
