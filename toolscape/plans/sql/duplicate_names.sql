WITH ${raw}
SELECT tool_name, count(*) AS listing_count, min(listing_id) AS kept_listing_id,
    first(category ORDER BY listing_id) AS kept_category, count(DISTINCT category) AS category_count,
    count(DISTINCT (category, vertical, free_plan, starting_price_usd, highest_plan_price_usd, plan_count, rating,
                    features_count, website)) > 1 AS conflicting
FROM raw WHERE tool_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
