-- Per request side, the first five not-found rows in report order and how many more there are.
SELECT request_id, side, rank::INT AS rank, pos::BIGINT AS pos, content, greatest(n_not_found - 5, 0)::BIGINT AS n_more
FROM (SELECT request_id, side, pos, content,
             row_number() OVER (PARTITION BY request_id, side ORDER BY
                 CASE WHEN side = 'right' THEN 0 WHEN status = 'over_cap' THEN 0 WHEN status = 'missing' THEN 1
                      WHEN status = 'surplus' THEN 2 ELSE 3 END, pos) AS rank,
             count(*) OVER (PARTITION BY request_id, side) AS n_not_found
      FROM statuses WHERE status <> 'found')
WHERE rank <= 5
