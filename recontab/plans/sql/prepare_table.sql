-- Prepared rows of requests naming both files, with their content.
SELECT request_id, side, pos::BIGINT AS pos, cells, content FROM fingerprinted WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
