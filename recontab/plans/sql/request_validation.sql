-- Checks of each request before it runs: files, sides, names against the prefix, exclusions.
SELECT request_id, left_ok, right_ok, prefix_ok, n_bad_exclusions, left_ok AND right_ok AS runnable
FROM (SELECT r.request_id,
             coalesce(l.side = 'source', false) AS left_ok,
             r.right_file_id IS NOT NULL AND coalesce(t.side = 'target', false) AS right_ok,
             coalesce(starts_with(lower(regexp_replace(l.file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                                  lower(regexp_replace(r.table_prefix, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), true)
             AND coalesce(starts_with(lower(regexp_replace(t.file_name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                                      lower(regexp_replace(r.table_prefix, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), true) AS prefix_ok,
             (CASE WHEN r.exclude_columns IS NULL OR lw.w IS NULL THEN 0
                   ELSE len(r.exclude_columns)
                        - len(list_distinct(list_filter(r.exclude_columns, lambda x: x >= 0 AND x < lw.w))) END)::INT
                 AS n_bad_exclusions
      FROM reconcile_requests r
      LEFT JOIN extract_files l ON l.file_id = r.left_file_id
      LEFT JOIN extract_files t ON t.file_id = r.right_file_id
      LEFT JOIN (SELECT request_id, w FROM side_facts WHERE side = 'left' AND n > 0 AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)) lw
        ON lw.request_id = r.request_id)
