-- Per scanned side of requests naming both files: rows, distinct fingerprints and
-- the duplicated share.
SELECT s.request_id, s.side, count(f.pos)::BIGINT AS n_rows, count(DISTINCT f.fingerprint)::BIGINT AS n_distinct,
       CASE WHEN count(f.pos) = 0 THEN 0.0
            ELSE (1 - count(DISTINCT f.fingerprint) / count(f.pos)) * 100 END AS dup_pct
FROM side_facts s LEFT JOIN fingerprinted f USING (request_id, side)
WHERE s.ok AND s.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
GROUP BY s.request_id, s.side
