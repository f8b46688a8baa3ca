WITH ${raw}, ${tools},
used AS (
    SELECT listing_id, vertical, coalesce(starting_price_usd, 0) AS price,
        count(*) OVER (PARTITION BY vertical) AS total
    FROM tools WHERE tool_name IS NOT NULL AND vertical IS NOT NULL
),
banded AS (
    SELECT * FROM used
    JOIN (SELECT *, coalesce(if(isnan(upper_usd), NULL, upper_usd), 'inf') AS up_to FROM price_bands) ON price <= up_to
    QUALIFY row_number() OVER (PARTITION BY listing_id, scheme ORDER BY up_to, band_id) = 1
)
SELECT band_id, vertical, scheme, band_name, count(*) AS tool_count, median(price) AS median_price,
    count(*) / max(total) * 100 AS share_pct
FROM banded GROUP BY 1, 2, 3, 4
