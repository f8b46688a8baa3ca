WITH ${raw}, ${tools}, ${tiered},
placed AS (SELECT * FROM tiered WHERE vertical IS NOT NULL)
SELECT 'preview' AS report, least(count(*), 3) AS row_count FROM tools
UNION ALL SELECT 'run_summary', 1
UNION ALL SELECT 'describe_numeric', 8
UNION ALL SELECT 'vertical_distribution', count(DISTINCT vertical) FROM placed
UNION ALL SELECT 'top_categories', least(count(DISTINCT category), 15) FROM tools
UNION ALL SELECT 'starting_price_histogram',
    count(DISTINCT (vertical, least(greatest(floor(starting_price_usd / 5), -1), 39)))
    FROM placed WHERE starting_price_usd <= 200
UNION ALL SELECT 'tier_shares', count(DISTINCT (vertical, pricing_tier)) FROM placed
UNION ALL SELECT 'rating_box_stats', count(DISTINCT vertical) FROM placed WHERE rating IS NOT NULL
UNION ALL SELECT 'rating_trend', count(DISTINCT vertical) FROM placed WHERE rating IS NOT NULL
UNION ALL SELECT 'supported_category_correlation', count(category)
    FROM (SELECT category FROM tools GROUP BY 1 HAVING count(tool_name) >= 5)
UNION ALL SELECT 'free_vs_paid', count(DISTINCT free_plan) FROM filled
UNION ALL SELECT 'price_heatmap', count(DISTINCT category) FROM placed
