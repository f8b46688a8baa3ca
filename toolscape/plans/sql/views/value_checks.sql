-- One row per value rule and row of "checked", which has a group in "part" and its name's "copies".
value_checks AS (
    SELECT part, listing_id, tool_name, unnest([
        {'column_name': 'tool_name', 'expectation': 'unique', 'mostly': 1.0, 'text_value': tool_name,
         'number_value': NULL::DOUBLE, 'problem': if(tool_name IS NOT NULL AND copies > 1, 'repeated', NULL)},
        ('vertical', 'in_set', 1.0, vertical, NULL,
         if(vertical NOT IN ('Business', 'AI', 'Crypto'), 'not_in_set', NULL)),
        ('free_plan', 'in_set', 1.0, free_plan::VARCHAR, NULL, NULL),
        ('rating', 'between', 0.95, NULL, rating, if(rating < 0, 'too_low', if(rating > 5, 'too_high', NULL))),
        ('starting_price_usd', 'between', 0.99, NULL, starting_price_usd,
         if(starting_price_usd < 0, 'too_low', NULL)),
        ('highest_plan_price_usd', 'between', 0.99, NULL, highest_plan_price_usd,
         if(highest_plan_price_usd < 0, 'too_low', if(highest_plan_price_usd > 10000, 'too_high', NULL))),
        ('plan_count', 'between', 0.99, NULL, plan_count, if(plan_count < 1, 'too_low', NULL))
    ], recursive := true)
    FROM checked
),
scorecard AS (
    SELECT part, expectation, column_name,
        count(*) AS element_count,
        count(*) - count(text_value) - count(number_value) AS missing_count,
        count(problem) AS unexpected_count,
        element_count = missing_count
            OR (element_count - missing_count - unexpected_count) / (element_count - missing_count) >= mostly
            AS success
    FROM value_checks
    GROUP BY part, expectation, column_name, mostly
)
