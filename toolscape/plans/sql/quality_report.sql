WITH ${raw}, ${rule_results}
SELECT * FROM rule_results
UNION ALL
SELECT 'exists', name, name IN (SELECT column_name FROM (DESCRIBE listings)), NULL, NULL, NULL, NULL
FROM unnest(['tool_name', 'category', 'vertical', 'free_plan', 'starting_price_usd', 'highest_plan_price_usd',
             'plan_count', 'rating', 'features_count', 'website']) AS required (name)
