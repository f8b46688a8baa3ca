WITH ${raw}, ${tools}, ${filled}
SELECT tools.category,
    count(*) AS tool_count,
    count(*) - count(tools.highest_plan_price_usd) AS missing_highest,
    count(*) - count(tools.rating) AS missing_rating,
    avg(tools.highest_plan_price_usd) AS avg_highest_before,
    avg(filled.highest_plan_price_usd) AS avg_highest_after,
    avg(tools.rating) AS avg_rating_before,
    avg(filled.rating) AS avg_rating_after
FROM tools JOIN filled USING (listing_id)
WHERE tools.category IS NOT NULL
GROUP BY 1
