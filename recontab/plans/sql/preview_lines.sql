-- The five lowest-numbered lines of every file, stripped.
SELECT file_id, rank::INT AS rank, line_no, line
FROM (SELECT file_id, line_no, regexp_replace(line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line,
             row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS rank
      FROM lines)
WHERE rank <= 5
