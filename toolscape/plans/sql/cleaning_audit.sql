WITH ${raw}, ${tools},
origins AS (
    SELECT *, CASE
        WHEN highest_plan_price_usd IS NOT NULL THEN 'given'
        WHEN category IS NOT NULL AND count(highest_plan_price_usd) OVER (PARTITION BY category) > 0 THEN 'category'
        WHEN count(highest_plan_price_usd) OVER () > 0 THEN 'overall'
        ELSE 'zero' END AS origin
    FROM tools
)
SELECT (SELECT count(*) FROM raw) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT count(*) FROM raw) - count(*) AS duplicates_dropped,
    count(*) - count(starting_price_usd) AS null_starting_price,
    count(*) - count(highest_plan_price_usd) AS null_highest_price,
    count(*) - count(rating) AS null_rating,
    count(*) FILTER (origin = 'category') AS filled_from_category,
    count(*) FILTER (origin = 'overall') AS filled_from_overall,
    count(*) FILTER (origin = 'zero') AS filled_with_zero
FROM origins
