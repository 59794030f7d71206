-- The lines written for each request's left file: prepared cells joined by the delimiter, in row order.
SELECT request_id, (pos + 1)::BIGINT AS line_no, content AS line
FROM fingerprinted
WHERE side = 'left' AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
