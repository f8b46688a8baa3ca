WITH ${raw}, ${tools},
bins AS (
    SELECT n::INT AS bin_no, if(n = 0, NULL, 5 * (n - 1))::DOUBLE AS bin_start, (5 * n)::DOUBLE AS bin_end
    FROM range(41) AS numbers (n)
)
SELECT vertical, bin_no, bin_start, bin_end, count(*) AS tool_count
FROM (SELECT vertical, coalesce(starting_price_usd, 0) AS price FROM tools WHERE vertical IS NOT NULL)
JOIN bins ON (bin_start IS NULL OR price >= bin_start) AND (price < bin_end OR (price = 200 AND bin_no = 40))
GROUP BY ALL
