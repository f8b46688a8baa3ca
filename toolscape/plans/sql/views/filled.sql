filled AS (
    SELECT tools.* REPLACE (
        coalesce(free_plan, false) AS free_plan,
        coalesce(starting_price_usd, 0) AS starting_price_usd,
        coalesce(highest_plan_price_usd, usual, (SELECT median(highest_plan_price_usd) FROM tools), 0)
            AS highest_plan_price_usd,
        coalesce(plan_count, 0) AS plan_count,
        coalesce(rating, (SELECT median(rating) FROM tools)) AS rating,
        coalesce(features_count, 0) AS features_count)
    FROM tools
    LEFT JOIN (SELECT category, median(highest_plan_price_usd) AS usual FROM tools GROUP BY 1) USING (category)
)
