-- Per request side and fingerprint, every position holding it, ascending.
SELECT request_id, side, fingerprint, list(pos::BIGINT ORDER BY pos) AS positions, count(*)::BIGINT AS n
FROM fingerprinted WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
GROUP BY request_id, side, fingerprint
