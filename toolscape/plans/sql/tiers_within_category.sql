WITH ${raw}, ${tools}, ${filled},
edges AS (
    SELECT category,
        quantile_cont(rating, [0, 0.33, 0.67, 1]) AS r, quantile_cont(features_count, [0, 0.33, 0.67, 1]) AS f
    FROM filled GROUP BY category
)
SELECT listing_id, category,
    CASE WHEN list_unique(r) < 4 THEN 'Mid' WHEN rating <= r[2] THEN 'Low'
         WHEN rating > r[3] THEN 'High' ELSE 'Mid' END AS rating_tier,
    CASE WHEN list_unique(f) < 4 THEN 'Mid' WHEN features_count <= f[2] THEN 'Low'
         WHEN features_count > f[3] THEN 'High' ELSE 'Mid' END AS features_tier
FROM filled JOIN edges USING (category)
