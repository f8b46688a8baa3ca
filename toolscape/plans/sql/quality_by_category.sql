WITH ${raw},
checked AS (SELECT *, category AS part, count(*) OVER (PARTITION BY tool_name) AS copies FROM raw),
${value_checks}
SELECT part AS category, * EXCLUDE (part, expectation) FROM scorecard WHERE part IS NOT NULL
