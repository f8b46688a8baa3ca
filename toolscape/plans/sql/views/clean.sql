${filled},
edges AS (
    SELECT quantile_cont(rating, [0, 0.33, 0.67, 1]) AS r, quantile_cont(features_count, [0, 0.33, 0.67, 1]) AS f
    FROM filled
),
clean AS (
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
    FROM (SELECT *, (SELECT r FROM edges) AS r, (SELECT f FROM edges) AS f FROM filled)
)
