-- Per request side and kept position: cells trimming changes, and trimmed cells
-- canonicalising would change.
SELECT request_id, side, (i - 1)::INT AS position,
       count(*) FILTER (WHERE c IS NOT NULL AND c <> t)::BIGINT AS n_trimmed,
       count(*) FILTER (WHERE t IS NOT NULL AND t <> regexp_replace(translate(t, ', ' || chr(160), '.'), '[^A-Za-z0-9\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.,;:_()/\-]', '.', 'g'))::BIGINT AS n_canonicalized
FROM (SELECT request_id, side, i, c, regexp_replace(c, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
      FROM (SELECT n.request_id, n.side, list_transform(f.keep, lambda k: n.fields[k + 1]) AS cells
            FROM numbered n JOIN side_facts f USING (request_id, side)
            WHERE f.ok AND n.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)),
           LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS i, unnest(cells) AS c))
GROUP BY request_id, side, i
