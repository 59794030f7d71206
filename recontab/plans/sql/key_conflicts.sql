-- Keys (first prepared cell) carried by rows with two or more distinct fingerprints.
SELECT request_id, side, cells[1] AS key, count(*)::BIGINT AS n_rows, count(DISTINCT fingerprint)::BIGINT AS n_versions
FROM fingerprinted WHERE len(cells) > 0 AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
GROUP BY request_id, side, cells[1]
HAVING count(DISTINCT fingerprint) >= 2
