WITH ${current_catalog},
frozen AS (WITH ${tools}, ${clean} SELECT * FROM edges),
refitted AS (WITH tools AS (SELECT * FROM current_catalog), ${clean} SELECT * FROM edges),
known AS (
    SELECT 'rating' AS column_name, rating AS x, (SELECT r FROM frozen) AS was, (SELECT r FROM refitted) AS now
    FROM current_catalog WHERE rating IS NOT NULL
    UNION ALL
    SELECT 'features_count', features_count, (SELECT f FROM frozen), (SELECT f FROM refitted)
    FROM current_catalog WHERE features_count IS NOT NULL
)
SELECT column_name,
    CASE WHEN list_unique(was) < 4 THEN 'Mid' WHEN x <= was[2] THEN 'Low'
         WHEN x > was[3] THEN 'High' ELSE 'Mid' END AS frozen_tier,
    CASE WHEN list_unique(now) < 4 THEN 'Mid' WHEN x <= now[2] THEN 'Low'
         WHEN x > now[3] THEN 'High' ELSE 'Mid' END AS refitted_tier,
    count(*) AS tool_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100 AS share_pct
FROM known GROUP BY 1, 2, 3
