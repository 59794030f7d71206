-- Per request and field position: which sides have it, their types, whether they differ.
-- A side that failed to scan has no prepared rows and counts as width 0.
SELECT t.request_id, (i - 1)::INT AS position,
       CASE WHEN i <= t.wl AND i <= t.wr THEN 'both' WHEN i <= t.wl THEN 'left_only' ELSE 'right_only' END AS presence,
       CASE WHEN i <= t.wl THEN 'string' END AS left_type,
       CASE WHEN i <= t.wr THEN 'string' END AS right_type,
       CASE WHEN t.wl = t.wr THEN false END AS type_differs
FROM (SELECT request_id, wl, wr, unnest(range(1, greatest(wl, wr) + 1)) AS i
      FROM (SELECT request_id, CASE WHEN ok1 THEN w1 ELSE 0 END AS wl, CASE WHEN ok2 THEN w2 ELSE 0 END AS wr
            FROM thresholds WHERE right_file_id IS NOT NULL)) t
