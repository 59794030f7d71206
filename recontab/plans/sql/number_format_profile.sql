-- Per request side and position: how many trimmed cells write numbers in each style.
SELECT request_id, side, (i - 1)::INT AS position,
       CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN 'plain'
            WHEN regexp_full_match(t, '-?[0-9]+,[0-9]+') THEN 'decimal_comma'
            WHEN regexp_full_match(t, '-?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+') THEN 'dot_thousands'
            WHEN regexp_full_match(t, '-?[0-9]{1,3}(,[0-9]{3})+\.[0-9]+') THEN 'comma_thousands'
            WHEN t = '' THEN 'empty' ELSE 'text' END AS style,
       count(*)::BIGINT AS n_cells
FROM (SELECT request_id, side, i, regexp_replace(c, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
      FROM (SELECT n.request_id, n.side, list_transform(range(0, f.w), lambda k: n.fields[k + 1]) AS cells
            FROM numbered n JOIN side_facts f USING (request_id, side)
            WHERE f.ok AND n.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)),
           LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS i, unnest(cells) AS c))
WHERE t IS NOT NULL
GROUP BY ALL
