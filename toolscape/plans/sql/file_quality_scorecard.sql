WITH ${delivered},
checked AS (
    SELECT *, line_id AS listing_id, file_name AS part, count(*) OVER (PARTITION BY file_name, tool_name) AS copies
    FROM delivered
),
${value_checks}
SELECT part AS file_name, * EXCLUDE (part, expectation) FROM scorecard
