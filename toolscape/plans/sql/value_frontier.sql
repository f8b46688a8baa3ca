WITH ${raw}, ${tools},
candidates AS (
    SELECT listing_id, tool_name, category, starting_price_usd, rating, features_count
    FROM tools
    WHERE category IS NOT NULL AND starting_price_usd > 0 AND rating BETWEEN 0 AND 5 AND features_count IS NOT NULL
)
SELECT * FROM candidates AS own ANTI JOIN candidates AS rival
    ON rival.category = own.category
    AND rival.starting_price_usd <= own.starting_price_usd
    AND rival.rating >= own.rating
    AND rival.features_count >= own.features_count
    AND (rival.starting_price_usd < own.starting_price_usd OR rival.rating > own.rating
         OR rival.features_count > own.features_count)
