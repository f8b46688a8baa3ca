checked AS (SELECT *, 'raw' AS part, count(*) OVER (PARTITION BY tool_name) AS copies FROM raw),
${value_checks}
