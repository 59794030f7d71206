-- Positional cells of each side of requests naming both files; NULL when the side failed.
SELECT n.request_id, n.side, n.pos::BIGINT AS pos,
       CASE WHEN f.ok THEN list_transform(range(0, f.w), lambda i: n.fields[i + 1]) END AS cells, f.ok
FROM numbered n JOIN side_facts f USING (request_id, side)
WHERE n.request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
