WITH ${raw}, ${tools}
SELECT listing_id, category, starting_price_usd,
    count(*) OVER peers AS peer_count,
    rank() OVER by_price AS price_rank,
    cume_dist() OVER by_price * 100 AS at_or_below_pct,
    starting_price_usd / median(starting_price_usd) OVER peers AS price_index
FROM tools WHERE category IS NOT NULL AND starting_price_usd > 0
WINDOW peers AS (PARTITION BY category), by_price AS (PARTITION BY category ORDER BY starting_price_usd)
