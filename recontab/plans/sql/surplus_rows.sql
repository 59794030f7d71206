-- Prepared rows past the shorter side's length, whatever their content.
SELECT f.request_id, f.side, f.pos::BIGINT AS pos, f.cells
FROM fingerprinted f
JOIN (SELECT request_id, min(n) AS m FROM side_facts GROUP BY request_id HAVING count(*) = 2) x USING (request_id)
WHERE f.pos >= x.m
