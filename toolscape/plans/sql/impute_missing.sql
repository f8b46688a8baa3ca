WITH ${raw},
offers AS (
    SELECT listing_id, starting_price_usd AS starting, highest_plan_price_usd AS highest, rating AS rated,
        if(category IS NULL, NULL, median(highest_plan_price_usd) OVER (PARTITION BY category)) AS category_price,
        median(highest_plan_price_usd) OVER () AS overall_price,
        median(rating) OVER () AS overall_rating
    FROM raw
)
SELECT listing_id,
    coalesce(starting, 0) AS starting_price_usd,
    if(starting IS NULL, 'zero', 'given') AS starting_source,
    coalesce(highest, category_price, overall_price, 0) AS highest_plan_price_usd,
    CASE WHEN highest IS NOT NULL THEN 'given' WHEN category_price IS NOT NULL THEN 'category'
         WHEN overall_price IS NOT NULL THEN 'overall' ELSE 'zero' END AS highest_source,
    coalesce(rated, overall_rating) AS rating,
    CASE WHEN rated IS NOT NULL THEN 'given' WHEN overall_rating IS NOT NULL THEN 'overall'
         ELSE 'none' END AS rating_source
FROM offers
