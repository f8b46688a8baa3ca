WITH ${delivered},
named AS (
    SELECT file_name, tool_name, tool_name IN (SELECT tool_name FROM listings WHERE tool_name IS NOT NULL) AS known,
        arg_min(file_name, line_id) OVER (PARTITION BY tool_name) AS first_file
    FROM delivered WHERE tool_name IS NOT NULL
)
SELECT file_name, count(DISTINCT tool_name) AS name_count,
    count(DISTINCT tool_name) FILTER (known) AS catalog_count,
    count(DISTINCT tool_name) FILTER (NOT known AND first_file <> file_name) AS delivered_before_count,
    count(DISTINCT tool_name) FILTER (NOT known AND first_file = file_name) AS new_count
FROM named GROUP BY 1
