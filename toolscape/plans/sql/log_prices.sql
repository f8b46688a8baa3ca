WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, category, highest_plan_price_usd, log_highest_price FROM clean
