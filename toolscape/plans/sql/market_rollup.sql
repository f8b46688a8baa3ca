WITH ${raw}, ${tools}, ${tiered}
SELECT (3 - bit_count(grouping(vertical, category, pricing_tier)))::INT AS depth, vertical, category, pricing_tier,
    count(tool_name) AS tool_count, avg(free_plan::DOUBLE) * 100 AS free_plan_pct, avg(rating) AS avg_rating,
    median(starting_price_usd) AS median_starting_price
FROM tiered WHERE vertical IS NOT NULL AND category IS NOT NULL
GROUP BY ROLLUP (vertical, category, pricing_tier) HAVING count(*) > 0
