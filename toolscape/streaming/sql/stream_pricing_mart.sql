WITH ${current_catalog}, tools AS (SELECT * FROM current_catalog), ${tiered}
SELECT vertical, pricing_tier, count(*) AS tool_count,
    count(*) / sum(count(*)) OVER (PARTITION BY vertical) * 100 AS share_pct,
    avg(features_count) AS avg_features, avg(starting_price_usd) AS avg_starting_price
FROM tiered WHERE tool_name IS NOT NULL AND vertical IS NOT NULL GROUP BY 1, 2
