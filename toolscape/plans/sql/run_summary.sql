WITH ${raw}, ${tools}, ${filled}
SELECT count(*) AS total_tools,
    count(DISTINCT category) AS categories,
    (SELECT coalesce(string_agg(vertical, ', ' ORDER BY first_id), '')
     FROM (SELECT vertical, min(listing_id) AS first_id FROM tools GROUP BY 1)) AS verticals,
    round_even(avg(free_plan::DOUBLE) * 100 * 10, 0) / 10 AS free_plan_pct,
    round_even(round(avg(rating) * 1000, 7), 0) / 1000 AS avg_rating,
    round_even(avg(features_count::DOUBLE) * 10, 0) / 10 AS avg_features
FROM filled
