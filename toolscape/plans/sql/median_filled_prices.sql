WITH ${raw}, ${tools}, ${filled}
SELECT listing_id, tools.category, filled.highest_plan_price_usd,
    CASE WHEN tools.highest_plan_price_usd IS NOT NULL THEN 'given'
         WHEN tools.category IN (SELECT category FROM tools WHERE highest_plan_price_usd IS NOT NULL) THEN 'group'
         WHEN count(tools.highest_plan_price_usd) OVER () > 0 THEN 'overall'
         ELSE 'default' END AS highest_plan_price_usd_source
FROM tools JOIN filled USING (listing_id)
