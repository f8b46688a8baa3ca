WITH ${updates}, ${pricing_tiers},
sightings AS (
    SELECT tool_name, epoch_us(observed_at) AS seen, starting_price_usd AS price
    FROM updates WHERE starting_price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tool_name, observed_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT *, max(seen) OVER (PARTITION BY tool_name) AS last_seen FROM sightings
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY tool_name ORDER BY seen)
),
spells AS (SELECT *, lead(seen) OVER (PARTITION BY tool_name ORDER BY seen) AS ended FROM starts),
steps AS (
    SELECT pricing_tier, (coalesce(ended, last_seen) - seen) // 86400000000 AS age_days,
        sum(count(*)) OVER (PARTITION BY pricing_tier ORDER BY age_days DESC)::BIGINT AS at_risk,
        count(ended) AS ended_count
    FROM spells JOIN pricing_tiers ON price > above AND price <= up_to
    WHERE seen < last_seen GROUP BY 1, 2
)
SELECT *, product(1 - ended_count / at_risk) OVER (PARTITION BY pricing_tier ORDER BY age_days) * 100 AS surviving_pct
FROM steps
