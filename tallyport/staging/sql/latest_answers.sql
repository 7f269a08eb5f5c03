-- The latest answer to each request of each feed.
SELECT * FROM feed_responses
QUALIFY row_number() OVER (PARTITION BY feed, request ORDER BY fetched_at DESC,
    response_id DESC) = 1
