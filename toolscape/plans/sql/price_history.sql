WITH ${updates},
counted AS (
    SELECT tool_name, observed_at, coalesce(starting_price_usd, 0) AS price, coalesce(free_plan, false) AS free
    FROM updates QUALIFY row_number() OVER (PARTITION BY tool_name, observed_at ORDER BY update_id DESC) = 1
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY tool_name ORDER BY observed_at) AS version_no
    FROM (
        SELECT *, (price, free) IS DISTINCT FROM lag((price, free)) OVER (PARTITION BY tool_name ORDER BY observed_at)
            AS changed
        FROM counted)
)
SELECT tool_name, version_no, price AS starting_price_usd, free AS free_plan, min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY tool_name ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY 1, 2, 3, 4
