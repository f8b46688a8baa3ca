WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, category, starting_price_usd, highest_plan_price_usd, price_range_usd FROM clean
