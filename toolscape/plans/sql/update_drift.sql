WITH ${raw}, ${tools}, ${updates},
weekly AS (
    SELECT *, date_trunc('week', observed_day)::DATE AS week_start FROM updates
    QUALIFY row_number() OVER (PARTITION BY week_start, tool_name ORDER BY observed_at DESC, update_id DESC) = 1
),
sides AS (
    FROM (
        SELECT *, true AS sampled FROM weekly
        UNION ALL BY NAME
        SELECT *, false AS sampled, unnest((SELECT list(DISTINCT week_start) FROM weekly)) AS week_start FROM tools)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (starting_price_usd, highest_plan_price_usd, plan_count, rating, features_count))
),
gaps AS (
    SELECT *, abs(
        count(value) FILTER (sampled) OVER up_to / nullif(count(value) FILTER (sampled) OVER whole, 0)
        - count(value) FILTER (NOT sampled) OVER up_to / nullif(count(value) FILTER (NOT sampled) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY week_start, column_name),
        up_to AS (PARTITION BY week_start, column_name ORDER BY value)
)
SELECT week_start, column_name, count(value) FILTER (sampled) AS value_count,
    count(*) FILTER (sampled AND value IS NULL) AS missing_count, max(gap) AS distance
FROM gaps GROUP BY 1, 2
