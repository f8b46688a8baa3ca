WITH ${raw}, ${tools}, ${hosted},
shares AS (
    SELECT category, host, count(*) AS tools, 100 * tools / sum(tools) OVER (PARTITION BY category) AS share
    FROM hosted WHERE category IS NOT NULL AND contains(host, '.')
    GROUP BY category, host
)
SELECT category, sum(tools)::BIGINT AS tool_count, count(*) AS host_count,
    first(host ORDER BY tools DESC, host) AS top_host, max(share) AS top_host_pct, sum(share * share) AS concentration
FROM shares GROUP BY category
