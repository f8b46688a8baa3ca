WITH ${timely},
checked AS (SELECT *, update_id AS listing_id, observed_day AS part, 1 AS copies FROM timely),
${value_checks}
SELECT part AS observed_day, * EXCLUDE (part, expectation)
FROM scorecard WHERE column_name NOT IN ('tool_name', 'free_plan')
