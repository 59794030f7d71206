-- Found left rows with every right position holding the same fingerprint.
SELECT s.request_id, s.pos::BIGINT AS pos, r.right_positions, s.content
FROM statuses s
JOIN fingerprinted f ON f.request_id = s.request_id AND f.side = s.side AND f.pos = s.pos
JOIN (SELECT request_id, fingerprint, list(pos::BIGINT ORDER BY pos) AS right_positions
      FROM fingerprinted WHERE side = 'right' GROUP BY request_id, fingerprint) r
  ON r.request_id = s.request_id AND r.fingerprint = f.fingerprint
WHERE s.side = 'left' AND s.status = 'found'
