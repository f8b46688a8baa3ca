${filled},
features_mart AS (
    SELECT category,
        count(tool_name) AS tool_count,
        round_even(avg(features_count::DOUBLE) * 100, 0) / 100 AS avg_features,
        median(features_count) AS median_features,
        max(features_count) AS max_features,
        round_even(round(avg(rating) * 1000, 7), 0) / 1000 AS avg_rating,
        round_even(round(stddev_samp(rating) * 1000, 7), 0) / 1000 AS std_rating,
        CASE WHEN count(*) > 2 AND min(rating) < max(rating) AND min(features_count) < max(features_count)
             THEN round_even(round(corr(features_count, rating) * 1000, 7), 0) / 1000 END AS corr_features_rating,
        row_number() OVER (ORDER BY avg_features DESC, category) AS sort_no
    FROM filled
    WHERE category IS NOT NULL
    GROUP BY category
)
