split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS fields
    FROM (
        SELECT line_id, file_name, line_text AS given_text,
            line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
            if(is_header, regexp_replace(feed_lines.line_text, '^\x{FEFF}', ''), feed_lines.line_text) AS line_text
        FROM feed_lines WHERE feed_lines.line_text <> '')
),
headers AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing
    FROM (
        SELECT file_name,
            coalesce(any_value(fields) FILTER (is_header), []) AS names,
            count(*) FILTER (NOT is_header) AS record_count,
            ['tool_name', 'category', 'vertical', 'free_plan', 'starting_price_usd', 'highest_plan_price_usd',
             'plan_count', 'rating', 'features_count', 'website'] AS required
        FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN split_lines USING (file_name)
        GROUP BY file_name)
)
