WITH ${raw}, ${tools},
ranked AS (
    SELECT category,
        rank() OVER (PARTITION BY category ORDER BY features_count)
            + (count(*) OVER (PARTITION BY category, features_count) - 1) / 2 AS x,
        rank() OVER (PARTITION BY category ORDER BY rating)
            + (count(*) OVER (PARTITION BY category, rating) - 1) / 2 AS y
    FROM tools WHERE category IS NOT NULL AND features_count IS NOT NULL AND rating IS NOT NULL
)
SELECT category, count(*) AS pair_count,
    CASE WHEN count(*) > 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY 1
