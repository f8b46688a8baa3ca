WITH ${raw}, ${tools}, ${filled},
checked AS (
    SELECT *, count(*) OVER (PARTITION BY part, tool_name) AS copies
    FROM (SELECT *, 'raw' AS part FROM raw UNION ALL SELECT *, 'clean' FROM filled)
),
${value_checks},
wanted AS (
    SELECT part, unnest(['tool_name', 'rating', 'starting_price_usd', 'highest_plan_price_usd', 'vertical',
                         'free_plan', 'plan_count']) AS column_name
    FROM unnest(['raw', 'clean']) AS stages (part)
)
SELECT part AS stage, column_name, coalesce(COLUMNS('_count$'), 0), coalesce(success, true) AS success
FROM wanted LEFT JOIN scorecard USING (part, column_name)
