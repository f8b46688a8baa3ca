${filled},
${pricing_tiers},
tiered AS (
    SELECT * FROM filled JOIN pricing_tiers ON starting_price_usd > above AND starting_price_usd <= up_to
)
