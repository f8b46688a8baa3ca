WITH ${raw}, ${tools}, ${filled}
SELECT listing_id, starting_price_usd FROM filled WHERE starting_price_usd <= 200
