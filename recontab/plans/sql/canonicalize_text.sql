-- Trimmed cells canonicalised, for requests that ask for it.
SELECT n.request_id, n.side, n.pos::BIGINT AS pos,
       CASE WHEN f.ok THEN list_transform(range(0, f.w), lambda i:
            regexp_replace(translate(regexp_replace(n.fields[i + 1], '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ', ' || chr(160), '.'),
                           '[^A-Za-z0-9\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.,;:_()/\-]', '.', 'g')) END AS cells
FROM numbered n JOIN side_facts f USING (request_id, side)
WHERE f.canonicalize AND n.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
