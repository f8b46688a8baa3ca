${raw},
${updates},
current_catalog AS (
    SELECT 'update' AS source, update_id AS source_id, * EXCLUDE (update_id, received_at, observed_day) FROM latest
    UNION ALL BY NAME
    SELECT 'catalog' AS source, listing_id AS source_id, * EXCLUDE (listing_id)
    FROM raw ANTI JOIN latest USING (tool_name)
    QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY listing_id) = 1
)
