WITH ${timely}
SELECT observed_day - age::INT AS window_start, category, count(*) AS update_count,
    count(DISTINCT tool_name) AS tool_count, avg(rating) AS avg_rating,
    count(*) FILTER (free_plan) / count(*) * 100 AS free_plan_pct
FROM (SELECT *, unnest(range(7)) AS age FROM timely WHERE category IS NOT NULL)
GROUP BY 1, 2
