WITH ${raw}, ${tools}, ${clean},
numbers AS (
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        starting_price_usd, highest_plan_price_usd, plan_count, rating, features_count,
        price_range_usd, price_per_feature_usd, log_highest_price))
    UNION ALL BY NAME
    SELECT unnest(['starting_price_usd', 'highest_plan_price_usd', 'plan_count', 'rating', 'features_count',
                   'price_range_usd', 'price_per_feature_usd', 'log_highest_price']) AS column_name
),
described AS (
    SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS q2,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM numbers GROUP BY 1
)
SELECT column_name, value_count, round_even(round(COLUMNS(* EXCLUDE (column_name, value_count)) * 100, 8), 0) / 100
FROM described
