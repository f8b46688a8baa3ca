feed AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(starting_price_usd), NULL, starting_price_usd) AS starting_price_usd,
        if(isnan(highest_plan_price_usd), NULL, highest_plan_price_usd) AS highest_plan_price_usd,
        if(isnan(rating), NULL, rating) AS rating),
        make_timestamp(epoch_us(observed_at))::DATE AS observed_day
    FROM listing_updates
)
