WITH ${feed}
SELECT * EXCLUDE (observed_at, observed_day) FROM feed
QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY received_at, update_id) = 1
