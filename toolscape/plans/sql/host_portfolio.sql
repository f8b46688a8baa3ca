WITH ${raw}, ${tools}, ${hosted}
SELECT host, count(*) AS tool_count, count(DISTINCT category) AS category_count,
    count(*) FILTER (free_plan) AS free_plan_count, avg(rating) AS avg_rating,
    first(vertical ORDER BY votes DESC, vertical) AS dominant_vertical
FROM (SELECT *, count(vertical) OVER (PARTITION BY host, vertical) AS votes FROM hosted WHERE contains(host, '.'))
GROUP BY host HAVING count(*) > 1
