WITH ${raw}, ${tools}, ${filled}
SELECT if(free_plan, 'Has free plan', 'Paid only') AS segment, count(tool_name) AS tool_count,
    avg(rating) AS avg_rating, avg(features_count) AS avg_features, avg(plan_count) AS avg_plan_count
FROM filled GROUP BY 1
