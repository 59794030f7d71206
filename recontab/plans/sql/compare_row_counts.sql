-- Both sides' data row counts per request whose two sides scanned.
SELECT l.request_id, l.n::BIGINT AS n1, r.n::BIGINT AS n2, l.n = r.n AS equal, abs(l.n - r.n)::BIGINT AS diff
FROM side_facts l JOIN side_facts r ON r.request_id = l.request_id AND l.side = 'left' AND r.side = 'right'
WHERE l.ok AND r.ok
