-- Canonical rows reached from two or more distinct trimmed rows.
SELECT request_id, side, canonical, count(DISTINCT trimmed_key)::BIGINT AS n_variants, count(*)::BIGINT AS n_rows
FROM (SELECT request_id, side,
             list_transform(cells, lambda c: coalesce(c, '')) AS trimmed_key,
             CASE WHEN len(cells) = 0 THEN ''
                  ELSE list_reduce(list_transform(cells, lambda c: coalesce(
                      regexp_replace(translate(c, ', ' || chr(160), '.'), '[^A-Za-z0-9\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.,;:_()/\-]', '.', 'g'), '')),
                      lambda a, b: a || delimiter || b) END AS canonical
      FROM trimmed WHERE canonicalize AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL))
GROUP BY request_id, side, canonical
HAVING count(DISTINCT trimmed_key) >= 2
