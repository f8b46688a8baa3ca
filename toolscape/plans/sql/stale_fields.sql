WITH ${raw}, ${tools}, ${updates},
sides AS (
    FROM (
        SELECT side, tool_name, category, vertical, website, free_plan::VARCHAR AS free_plan,
            (COLUMNS('_usd$|_count$|^rating$') + 0)::VARCHAR
        FROM (SELECT *, 'old' AS side FROM tools UNION ALL BY NAME SELECT *, 'new' AS side FROM latest))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, tool_name))))
),
pairs AS (
    SELECT tool_name, column_name, was.value AS old_value, now.value AS new_value
    FROM sides AS was JOIN sides AS now USING (tool_name, column_name)
    WHERE was.side = 'old' AND now.side = 'new'
)
SELECT column_name, count(tool_name) AS tool_count,
    count(*) FILTER (old_value <> new_value) AS changed_count,
    count(new_value) FILTER (old_value IS NULL) AS supplied_count,
    count(old_value) FILTER (new_value IS NULL) AS lost_count
FROM (SELECT column_name FROM (DESCRIBE listings)) LEFT JOIN pairs USING (column_name)
WHERE column_name NOT IN ('listing_id', 'tool_name')
GROUP BY 1
