tools AS (
    SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY listing_id) = 1
)
