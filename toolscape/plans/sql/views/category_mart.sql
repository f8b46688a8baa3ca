${filled},
${dominant},
category_mart AS (
    SELECT category,
        count(tool_name) AS tool_count,
        round_even(avg(free_plan::DOUBLE) * 100 * 10, 0) / 10 AS free_plan_pct,
        round_even(round(avg(rating) * 1000, 7), 0) / 1000 AS avg_rating,
        median(starting_price_usd) AS median_starting_price,
        median(highest_plan_price_usd) AS median_highest_price,
        round_even(avg(features_count::DOUBLE) * 10, 0) / 10 AS avg_features,
        round_even(avg(plan_count::DOUBLE) * 10, 0) / 10 AS avg_plan_count,
        round_even(avg((free_plan AND starting_price_usd > 0)::DOUBLE) * 100 * 10, 0) / 10 AS freemium_pct,
        any_value(dominant_vertical) AS dominant_vertical,
        row_number() OVER (ORDER BY count(tool_name) DESC, category) AS sort_no
    FROM filled LEFT JOIN dominant USING (category)
    WHERE category IS NOT NULL
    GROUP BY category
)
