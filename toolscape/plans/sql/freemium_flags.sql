WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, free_plan, starting_price_usd, is_freemium FROM clean
