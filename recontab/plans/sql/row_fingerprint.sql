-- The fingerprint of every prepared row.
SELECT request_id, side, pos::BIGINT AS pos, fingerprint FROM fingerprinted WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
