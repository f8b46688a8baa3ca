WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, starting_price_usd, features_count, price_per_feature_usd FROM clean
