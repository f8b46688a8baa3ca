pricing_tiers (tier_no, pricing_tier, above, up_to) AS (
    VALUES (1, 'Free', '-inf'::DOUBLE, 0), (2, 'Budget', 0, 20), (3, 'Mid-Market', 20, 100),
           (4, 'Premium', 100, 'inf'::DOUBLE)
)
