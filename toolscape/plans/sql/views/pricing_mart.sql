${tiered},
pricing_mart AS (
    SELECT vertical, pricing_tier,
        count(tool_name) AS tool_count,
        round_even(round(avg(rating) * 1000, 7), 0) / 1000 AS avg_rating,
        round_even(avg(features_count::DOUBLE) * 10, 0) / 10 AS avg_features,
        median(starting_price_usd) AS median_price,
        round_even(tool_count / nullif(sum(tool_count) OVER (PARTITION BY vertical), 0) * 100 * 10, 0) / 10
            AS share_pct,
        row_number() OVER (ORDER BY vertical, tier_no) AS sort_no
    FROM tiered
    WHERE vertical IS NOT NULL
    GROUP BY vertical, pricing_tier, tier_no
)
