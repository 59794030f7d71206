-- Differing cells between the single left and single right row of each key (cell 0).
SELECT request_id, key, (i - 1)::INT AS position, left_pos, right_pos, lc[i] AS left_value, rc[i] AS right_value
FROM (SELECT l.request_id, l.key, l.pos::BIGINT AS left_pos, r.pos::BIGINT AS right_pos, l.cells AS lc, r.cells AS rc,
             unnest(range(1, len(l.cells) + 1)) AS i
      FROM (SELECT request_id, cells[1] AS key, min(pos) AS pos, any_value(cells) AS cells
       FROM fingerprinted WHERE side = 'left' AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
       GROUP BY request_id, cells[1] HAVING count(*) = 1) l
      JOIN (SELECT request_id, cells[1] AS key, min(pos) AS pos, any_value(cells) AS cells
       FROM fingerprinted WHERE side = 'right' AND request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
       GROUP BY request_id, cells[1] HAVING count(*) = 1) r ON r.request_id = l.request_id AND r.key = l.key
      JOIN thresholds t ON t.request_id = l.request_id
      WHERE t.ok1 AND t.ok2 AND t.w1 = t.w2 AND t.w1 > 0)
WHERE lc[i] IS DISTINCT FROM rc[i]
