WITH ${raw}, ${tools}, ${clean}
SELECT listing_id, price_range_usd, price_per_feature_usd, is_freemium, rating_tier, features_tier,
    log_highest_price FROM clean
