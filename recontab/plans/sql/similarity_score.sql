-- Per compared request: found left rows as a percentage of the longer side.
SELECT t.request_id, coalesce(c.n_found, 0)::BIGINT AS n_found,
       CASE WHEN greatest(t.n1, t.n2) = 0 THEN 100.0
            ELSE coalesce(c.n_found, 0) / greatest(t.n1, t.n2) * 100 END AS similarity
FROM thresholds t
LEFT JOIN (SELECT request_id, count(*) FILTER (WHERE side = 'left' AND status = 'found') AS n_found
           FROM statuses GROUP BY request_id) c USING (request_id)
WHERE t.status = 'compared'
