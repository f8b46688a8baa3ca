WITH ${raw}, ${cells}
SELECT column_name,
    count(copies) AS element_count,
    count(copies) - count(text) AS missing_count,
    count(DISTINCT text) AS distinct_count,
    coalesce(max(copies) FILTER (text IS NOT NULL), 0) AS top_count,
    min(number) AS min_value,
    max(number) AS max_value,
    max(length(text)) FILTER (kinds.column_type = 'VARCHAR') AS max_length
FROM kinds LEFT JOIN cells USING (column_name)
WHERE column_name <> 'listing_id'
GROUP BY 1
