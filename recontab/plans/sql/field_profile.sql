-- Per file and drop-request delimiter: fields of the first line and number of lines.
SELECT l.file_id, x.delimiter,
       len(string_split(regexp_replace(arg_min(l.line, l.line_no), '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), x.delimiter))::INT AS n_fields,
       count(*)::BIGINT AS n_lines
FROM lines l JOIN (SELECT DISTINCT file_id, delimiter FROM field_drops) x USING (file_id)
GROUP BY l.file_id, x.delimiter
