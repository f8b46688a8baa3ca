WITH ${raw}, ${raw_checks}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number_value, text_value) AS sort_no,
    text_value, number_value, count(*) AS occurrences
FROM value_checks WHERE problem IS NOT NULL
GROUP BY column_name, text_value, number_value
QUALIFY sort_no <= 20
