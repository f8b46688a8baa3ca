WITH ${raw}, ${tools}
SELECT listing_id, round_even(starting_price_usd * 100, 0) / 100 AS starting_price_usd,
    round_even(highest_plan_price_usd, 0) AS highest_plan_price_usd, round_even(rating * 10, 0) / 10 AS rating
FROM tools
