WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_text) AS content, min(line_id) AS first_line
    FROM feed_lines WHERE line_text <> '' GROUP BY 1
)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY first_line) AS original_file,
    len(content) AS line_count
FROM files QUALIFY file_name <> original_file
