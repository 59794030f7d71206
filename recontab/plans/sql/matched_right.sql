-- Right rows some looked-up left row matches, each once.
SELECT request_id, pos::BIGINT AS pos, content FROM statuses WHERE side = 'right' AND status = 'found'
