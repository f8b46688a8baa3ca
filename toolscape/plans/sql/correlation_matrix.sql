WITH ${raw}, ${tools},
measures AS (
    FROM (
        SELECT *, CASE WHEN highest_plan_price_usd > -1 THEN ln(1 + highest_plan_price_usd) END AS log_highest_price
        FROM tools WHERE vertical IN ('Business', 'AI', 'Crypto'))
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (features_count, log_highest_price, plan_count, rating, starting_price_usd))
)
SELECT a.vertical, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
    CASE WHEN pair_count > 2
        AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1 THEN corr(a.value, b.value) END AS correlation
FROM measures AS a JOIN measures AS b ON a.listing_id = b.listing_id AND a.name < b.name
GROUP BY 1, 2, 3
