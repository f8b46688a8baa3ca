WITH ${raw}, ${tools}, ${filled}
SELECT category,
    round_even(coalesce(median(highest_plan_price_usd) FILTER (vertical = 'AI'), 0), 0) AS ai,
    round_even(coalesce(median(highest_plan_price_usd) FILTER (vertical = 'Business'), 0), 0) AS business,
    round_even(coalesce(median(highest_plan_price_usd) FILTER (vertical = 'Crypto'), 0), 0) AS crypto
FROM filled WHERE category IS NOT NULL AND vertical IS NOT NULL GROUP BY 1
