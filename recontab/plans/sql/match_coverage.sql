-- Per request side with rows: found and not-found counts and their shares.
SELECT request_id, side,
       count(*) FILTER (WHERE status = 'found')::BIGINT AS n_found,
       count(*) FILTER (WHERE status <> 'found')::BIGINT AS n_not_found,
       count(*) FILTER (WHERE status = 'found') / count(*) * 100 AS found_pct,
       count(*) FILTER (WHERE status <> 'found') / count(*) * 100 AS not_found_pct
FROM statuses GROUP BY request_id, side
