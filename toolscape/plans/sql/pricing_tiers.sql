WITH ${raw}, ${tools}, ${tiered}
SELECT listing_id, tools.starting_price_usd, pricing_tier FROM tools JOIN tiered USING (listing_id)
