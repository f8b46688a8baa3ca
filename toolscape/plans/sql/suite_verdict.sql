WITH ${raw}, ${rule_results}
SELECT 17 - count(*) AS passed, count(*) AS failed, count(*) = 0 AS overall_success,
    string_agg(column_name, ',' ORDER BY column_name) AS failed_columns
FROM rule_results WHERE NOT success
