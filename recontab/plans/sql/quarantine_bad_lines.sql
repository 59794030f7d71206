-- Data lines whose field count differs from their file's first data line.
SELECT file_id, line_no, stripped AS line, nf::INT AS n_fields, CASE WHEN nf < w THEN 'short' ELSE 'long' END AS reason
FROM (SELECT b.*, w.w
      FROM (SELECT *, len(string_split(stripped, delimiter)) AS nf
       FROM (SELECT l.file_id, l.line_no, x.delimiter, regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped,
                    suffix(hex(dl.raw), '0D') AS has_cr
             FROM lines l
             JOIN distinct_lines dl ON dl.file_id = l.file_id AND dl.line_no = l.line_no
             JOIN (SELECT file_id, min(delimiter) AS delimiter
            FROM (SELECT left_file_id AS file_id, delimiter FROM reconcile_requests
                  UNION ALL SELECT right_file_id, delimiter FROM reconcile_requests WHERE right_file_id IS NOT NULL
                  UNION ALL SELECT file_id, delimiter FROM field_drops)
            GROUP BY file_id HAVING count(DISTINCT delimiter) = 1) x ON x.file_id = l.file_id)) b
      LEFT JOIN (SELECT file_id, arg_min(nf, line_no) AS w FROM (SELECT *, len(string_split(stripped, delimiter)) AS nf
       FROM (SELECT l.file_id, l.line_no, x.delimiter, regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped,
                    suffix(hex(dl.raw), '0D') AS has_cr
             FROM lines l
             JOIN distinct_lines dl ON dl.file_id = l.file_id AND dl.line_no = l.line_no
             JOIN (SELECT file_id, min(delimiter) AS delimiter
            FROM (SELECT left_file_id AS file_id, delimiter FROM reconcile_requests
                  UNION ALL SELECT right_file_id, delimiter FROM reconcile_requests WHERE right_file_id IS NOT NULL
                  UNION ALL SELECT file_id, delimiter FROM field_drops)
            GROUP BY file_id HAVING count(DISTINCT delimiter) = 1) x ON x.file_id = l.file_id)) WHERE stripped <> '' GROUP BY file_id) w
        ON w.file_id = b.file_id) v
WHERE stripped <> '' AND nf <> w
