WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, rating, features_count, rating_tier, features_tier FROM clean
