WITH ${raw}, ${tools}
SELECT vertical, count(*) AS tool_count, count(*) / sum(count(*)) OVER () * 100 AS share_pct,
    row_number() OVER (ORDER BY count(*) DESC, vertical) AS sort_no
FROM tools WHERE vertical IS NOT NULL GROUP BY 1
