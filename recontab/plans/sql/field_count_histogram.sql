-- Per request side, data lines per field count.
SELECT request_id, side, len(fields)::INT AS n_fields, count(*)::BIGINT AS n_lines
FROM data_rows WHERE request_id IN (SELECT request_id FROM reconcile_requests WHERE right_file_id IS NOT NULL)
GROUP BY request_id, side, len(fields)
