WITH ${raw}, ${raw_checks}
SELECT listing_id, column_name, problem, tool_name FROM value_checks WHERE problem IS NOT NULL
