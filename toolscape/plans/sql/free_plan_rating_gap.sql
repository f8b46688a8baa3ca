WITH ${raw}, ${tools},
rated AS (
    SELECT vertical, category, free_plan, rating,
        free_plan::INT - avg(free_plan::INT) OVER (PARTITION BY vertical, category) AS contrast,
        rating - avg(rating) OVER (PARTITION BY vertical, category, free_plan) AS residual
    FROM tools
    WHERE vertical IS NOT NULL AND category IS NOT NULL AND free_plan IS NOT NULL AND rating BETWEEN 0 AND 5
)
SELECT vertical, count(*) AS tool_count, count(DISTINCT category) FILTER (contrast <> 0) AS categories_compared,
    avg(rating) FILTER (free_plan) - avg(rating) FILTER (NOT free_plan) AS raw_gap,
    sum(contrast * rating) / nullif(sum(contrast ** 2), 0) AS like_for_like_gap,
    sqrt(sum(residual ** 2) / nullif((count(*) - count(DISTINCT (category, free_plan))) * sum(contrast ** 2), 0))
        AS standard_error
FROM rated GROUP BY 1
