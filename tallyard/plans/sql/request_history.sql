SELECT row_number() OVER (ORDER BY requested_at DESC, request_id DESC)::INTEGER AS rank_no, *
FROM data_requests
QUALIFY rank_no <= 20
