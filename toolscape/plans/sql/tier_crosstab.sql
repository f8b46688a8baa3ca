WITH ${raw}, ${tools}, ${clean}
SELECT vertical, rating_tier, features_tier, count(*) AS tool_count,
    count(*) / sum(count(*)) OVER (PARTITION BY vertical) * 100 AS share_pct,
    count(*) FILTER (is_freemium) AS freemium_count, median(price_range_usd) AS median_price_range
FROM clean WHERE vertical IS NOT NULL GROUP BY 1, 2, 3
