-- Left rows skipped by the cap, then missing ones, numbered in export order.
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY CASE WHEN status = 'over_cap' THEN 0 ELSE 1 END, pos)::BIGINT AS line_no,
       pos::BIGINT AS pos, content
FROM statuses WHERE side = 'left' AND status IN ('over_cap', 'missing')
