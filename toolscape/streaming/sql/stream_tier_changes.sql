WITH ${updates}, ${pricing_tiers},
accepted AS (
    SELECT *, coalesce(starting_price_usd, 0) AS new_price FROM updates
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY tool_name ORDER BY received_at, update_id)
)
SELECT update_id, tool_name, observed_at, was.pricing_tier AS old_tier, now.pricing_tier AS new_tier,
    old_price, new_price
FROM (SELECT *, lag(new_price) OVER (PARTITION BY tool_name ORDER BY received_at, update_id) AS old_price FROM accepted)
JOIN pricing_tiers AS was ON old_price > was.above AND old_price <= was.up_to
JOIN pricing_tiers AS now ON new_price > now.above AND new_price <= now.up_to
WHERE was.pricing_tier <> now.pricing_tier
