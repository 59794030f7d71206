-- Delivered files with table name and oversize flag, no prefix filter (DuckDB).
SELECT file_id, side, folder, file_name,
       CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1)
            ELSE regexp_replace(file_name, '\.[^.]*$', '') END AS table_name,
       size_bytes, size_bytes > 500 * 1048576 AS oversize
FROM extract_files
