WITH ${raw}, ${tools}, ${filled},
figures AS (
    FROM (
        SELECT stage, listing_id, tool_name, COLUMNS('_usd$|_count$|^rating$')::DOUBLE
        FROM (SELECT *, 'raw' AS stage FROM raw UNION ALL BY NAME SELECT *, 'filled' AS stage FROM filled))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage, listing_id, tool_name))))
),
first_known AS (
    SELECT tool_name, column_name, min(listing_id) AS later_listing_id, arg_min(value, listing_id) AS later_value
    FROM figures WHERE stage = 'raw' AND value IS NOT NULL GROUP BY tool_name, column_name
)
SELECT listing_id, tool_name, column_name, value AS filled_value, later_listing_id, later_value
FROM figures JOIN first_known USING (tool_name, column_name)
WHERE stage = 'filled' AND later_listing_id > listing_id
