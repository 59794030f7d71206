-- Cells at the kept positions, renumbered; failed sides left out.
SELECT n.request_id, n.side, n.pos::BIGINT AS pos, list_transform(f.keep, lambda i: n.fields[i + 1]) AS cells
FROM numbered n JOIN side_facts f USING (request_id, side)
WHERE f.ok AND n.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
