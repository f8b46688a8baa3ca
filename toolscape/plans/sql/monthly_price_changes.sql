WITH ${raw}, ${tools}, ${updates},
prices AS (
    SELECT tool_name, vertical, starting_price_usd AS price, NULL::DATE AS month_start FROM tools
    UNION ALL
    SELECT tool_name, vertical, starting_price_usd, date_trunc('month', observed_day)::DATE AS month_start
    FROM updates WHERE starting_price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tool_name, month_start ORDER BY observed_at DESC, update_id DESC) = 1
),
matched AS (
    SELECT *, lag(price) OVER (PARTITION BY tool_name ORDER BY month_start NULLS FIRST) AS earlier FROM prices
    QUALIFY price > 0 AND earlier > 0 AND vertical IS NOT NULL AND month_start IS NOT NULL
)
SELECT month_start, vertical, count(*) AS tool_count,
    count(*) FILTER (price > earlier) AS raised_count, count(*) FILTER (price < earlier) AS lowered_count,
    exp(avg(ln(price) - ln(earlier))) AS price_ratio
FROM matched GROUP BY month_start, vertical
