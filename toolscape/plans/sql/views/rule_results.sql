${raw_checks},
rules (expectation, column_name) AS (
    VALUES ('unique', 'tool_name'), ('between', 'rating'), ('between', 'starting_price_usd'),
           ('between', 'highest_plan_price_usd'), ('in_set', 'vertical'), ('in_set', 'free_plan'),
           ('between', 'plan_count')
),
rule_results AS (
    SELECT expectation, column_name, coalesce(success, true) AS success,
        coalesce(COLUMNS('_count$'), 0),
        unexpected_count / nullif(element_count - missing_count, 0) * 100 AS unexpected_percent
    FROM rules LEFT JOIN scorecard USING (expectation, column_name)
)
