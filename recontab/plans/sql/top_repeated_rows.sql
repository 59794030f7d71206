-- Per request side, the ten prepared rows repeated most often.
SELECT request_id, side, rank::INT AS rank, fingerprint, n, first_pos, content
FROM (SELECT request_id, side, fingerprint, count(*)::BIGINT AS n, min(pos)::BIGINT AS first_pos,
             arg_min(content, pos) AS content,
             row_number() OVER (PARTITION BY request_id, side ORDER BY count(*) DESC, fingerprint) AS rank
      FROM fingerprinted WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
      GROUP BY request_id, side, fingerprint HAVING count(*) >= 2)
WHERE rank <= 10
