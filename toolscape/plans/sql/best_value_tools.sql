WITH ${raw}, ${tools}, ${clean}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY price_per_feature_usd, rating DESC, listing_id) AS sort_no,
    listing_id, tool_name, price_per_feature_usd, rating
FROM clean
WHERE rating_tier = 'High' AND category IS NOT NULL AND starting_price_usd > 0 AND features_count > 0
QUALIFY sort_no <= 5
