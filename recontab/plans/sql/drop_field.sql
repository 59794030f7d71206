-- Each valid field drop request's file lines with that field removed.
SELECT drop_id, line_no,
       CASE WHEN len(pieces) <= field_index THEN stripped
            WHEN len(pieces) = 1 THEN ''
            ELSE list_reduce(list_filter(pieces, lambda p, j: j - 1 <> field_index),
                             lambda a, b: a || delimiter || b) END AS line
FROM (SELECT x.drop_id, x.field_index, x.delimiter, l.line_no, regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped,
             string_split(regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), x.delimiter) AS pieces
      FROM lines l
      JOIN (SELECT d.drop_id, d.file_id, d.field_index, d.delimiter
            FROM field_drops d
            JOIN (SELECT file_id, arg_min(line, line_no) AS first_line FROM lines GROUP BY file_id) f USING (file_id)
            WHERE d.field_index >= 0
              AND d.field_index < len(string_split(regexp_replace(f.first_line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), d.delimiter))) x
        USING (file_id))
