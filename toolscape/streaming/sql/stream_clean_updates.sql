WITH ${raw}, ${tools}, ${clean}, ${feed},
filled_feed AS (
    SELECT update_id, tool_name, category, vertical,
        coalesce(free_plan, false) AS free_plan,
        coalesce(starting_price_usd, 0) AS starting_price_usd,
        coalesce(highest_plan_price_usd, usual, (SELECT median(highest_plan_price_usd) FROM tools), 0)
            AS highest_plan_price_usd,
        coalesce(plan_count, 0) AS plan_count,
        coalesce(rating, (SELECT median(rating) FROM tools)) AS rating,
        coalesce(features_count, 0) AS features_count,
        website, (SELECT r FROM edges) AS r, (SELECT f FROM edges) AS f
    FROM feed
    LEFT JOIN (SELECT category, median(highest_plan_price_usd) AS usual FROM tools GROUP BY 1) USING (category)
)
SELECT * EXCLUDE (r, f),
    greatest(highest_plan_price_usd - starting_price_usd, 0) AS price_range_usd,
    if(features_count > 0, round_even(starting_price_usd / features_count * 10000, 0) / 10000, 0)
        AS price_per_feature_usd,
    free_plan AND starting_price_usd > 0 AS is_freemium,
    CASE WHEN list_unique(r) < 4 THEN 'Mid' WHEN rating <= r[2] THEN 'Low'
         WHEN rating > r[3] THEN 'High' ELSE 'Mid' END AS rating_tier,
    CASE WHEN list_unique(f) < 4 THEN 'Mid' WHEN features_count <= f[2] THEN 'Low'
         WHEN features_count > f[3] THEN 'High' ELSE 'Mid' END AS features_tier,
    CASE WHEN highest_plan_price_usd > -1 THEN ln(1 + highest_plan_price_usd) END AS log_highest_price
FROM filled_feed
