WITH ${raw}, ${tools}, ${updates}, ${pricing_tiers},
moves AS (
    SELECT if(listing_id IS NULL, NULL, coalesce(tools.starting_price_usd, 0)) AS old_price,
        coalesce(latest.starting_price_usd, 0) AS new_price
    FROM latest LEFT JOIN tools USING (tool_name)
)
SELECT coalesce(was.pricing_tier, 'New') AS from_tier, now.pricing_tier AS to_tier, count(*) AS tool_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_tier) * 100 AS share_pct,
    count(*) FILTER (new_price > old_price) AS raised_count, count(*) FILTER (new_price < old_price) AS lowered_count
FROM moves
JOIN pricing_tiers AS now ON new_price > now.above AND new_price <= now.up_to
LEFT JOIN pricing_tiers AS was ON old_price > was.above AND old_price <= was.up_to
GROUP BY 1, 2
