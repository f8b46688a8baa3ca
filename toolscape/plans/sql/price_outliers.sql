WITH ${raw}, ${tools},
priced AS (
    SELECT listing_id, category, highest_plan_price_usd, ln(1 + highest_plan_price_usd) AS log_highest_price
    FROM tools WHERE highest_plan_price_usd >= 0
),
quartiles AS (
    SELECT category, quantile_cont(log_highest_price, 0.25) AS q1, quantile_cont(log_highest_price, 0.75) AS q3
    FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT priced.*, if(log_highest_price < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (category)
WHERE log_highest_price NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
