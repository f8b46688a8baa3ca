WITH ${raw}, ${tools}, ${updates}, ${pricing_tiers},
snapshots AS (
    SELECT month_start, tool_name, vertical, coalesce(starting_price_usd, 0) AS price
    FROM (SELECT DISTINCT date_trunc('month', observed_day)::DATE AS month_start FROM updates)
    JOIN (FROM tools UNION ALL BY NAME FROM updates) ON coalesce(observed_day <= last_day(month_start), true)
    QUALIFY row_number() OVER (
        PARTITION BY month_start, tool_name ORDER BY observed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT month_start, vertical, pricing_tier, count(*) AS tool_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, vertical) * 100 AS share_pct,
    median(price) AS median_price
FROM snapshots JOIN pricing_tiers ON price > above AND price <= up_to
WHERE tool_name IS NOT NULL AND vertical IS NOT NULL
GROUP BY 1, 2, 3
