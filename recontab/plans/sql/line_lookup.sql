-- Lines named by line checks, each once.
SELECT l.file_id, l.line_no, l.line FROM lines l
WHERE EXISTS (SELECT 1 FROM line_checks c
              WHERE (c.left_file_id = l.file_id AND c.left_line_no = l.line_no)
                 OR (c.right_file_id = l.file_id AND c.right_line_no = l.line_no))
