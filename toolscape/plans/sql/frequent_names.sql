SELECT tool_name, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS named_rows
FROM listings WHERE tool_name IS NOT NULL GROUP BY 1
QUALIFY count_estimate > named_rows * 0.001
