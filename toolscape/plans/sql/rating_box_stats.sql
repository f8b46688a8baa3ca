WITH ${raw}, ${tools}, ${filled},
quartiles AS (
    SELECT vertical, quantile_cont(rating, 0.25) AS q1, median(rating) AS q2, quantile_cont(rating, 0.75) AS q3
    FROM filled WHERE rating IS NOT NULL GROUP BY 1
)
SELECT vertical, count(*) AS tool_count, q1, q2, q3, min(rating) FILTER (inside) AS lower_whisker,
    max(rating) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, rating BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM filled JOIN quartiles USING (vertical))
GROUP BY vertical, q1, q2, q3
