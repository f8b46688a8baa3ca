WITH ${raw}, ${cells},
tallies AS (
    SELECT rule_id, suite,
        expectation = 'exists' AND column_type IS NOT NULL AS found,
        coalesce(if(isnan(mostly), NULL, mostly), 1) AS required,
        CASE expectation WHEN 'unique' THEN column_type IS NOT NULL
            WHEN 'between' THEN column_type IN ('DOUBLE', 'BIGINT')
            WHEN 'in_set' THEN column_type IN ('VARCHAR', 'BOOLEAN') END AS applies,
        count(text) AS known,
        count(copies) - count(text) AS missing,
        count(text) FILTER (CASE expectation WHEN 'unique' THEN copies > 1
            WHEN 'between' THEN number < if(isnan(min_value), NULL, min_value)
                OR number > if(isnan(max_value), NULL, max_value)
            ELSE NOT coalesce(list_contains(value_set, text), false) END) AS unexpected
    FROM quality_rules LEFT JOIN kinds USING (column_name) LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT rule_id, suite,
    if(applies, known = 0 OR (known - unexpected) / known >= required, found) AS success,
    if(applies, missing, NULL) AS missing_count,
    if(applies, unexpected, NULL) AS unexpected_count,
    bool_and(success) OVER (PARTITION BY suite) AS suite_success
FROM tallies
