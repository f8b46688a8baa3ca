WITH ${raw}
SELECT * REPLACE (
    coalesce(free_plan, false) AS free_plan,
    coalesce(plan_count, 0) AS plan_count,
    coalesce(features_count, 0) AS features_count)
FROM raw
