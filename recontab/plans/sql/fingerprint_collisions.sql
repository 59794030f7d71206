-- Fingerprints shared by prepared rows whose cells differ.
SELECT request_id, side, fingerprint, count(DISTINCT list_transform(cells, lambda c: coalesce('v' || c, 'n')))::BIGINT AS n_variants
FROM fingerprinted WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
GROUP BY request_id, side, fingerprint
HAVING count(DISTINCT list_transform(cells, lambda c: coalesce('v' || c, 'n'))) >= 2
