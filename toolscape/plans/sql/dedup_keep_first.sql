SELECT *, count(*) OVER (PARTITION BY tool_name) - 1 AS dropped_count
FROM listings
QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY listing_id) = 1
