-- Right rows no looked-up left row matches.
SELECT request_id, pos::BIGINT AS pos, content FROM statuses WHERE side = 'right' AND status <> 'found'
