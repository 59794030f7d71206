-- Left rows looked up and not found.
SELECT request_id, pos::BIGINT AS pos, content FROM statuses WHERE side = 'left' AND status = 'missing'
