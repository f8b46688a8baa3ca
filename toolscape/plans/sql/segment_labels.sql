WITH ${raw}, ${tools}, ${filled}
SELECT listing_id, free_plan, if(free_plan, 'Has free plan', 'Paid only') AS segment FROM filled
