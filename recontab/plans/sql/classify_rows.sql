-- Row status of every prepared row of compared requests.
SELECT request_id, side, pos::BIGINT AS pos, status, is_surplus, content FROM statuses
