WITH ${raw}, ${tools}, ${filled}
SELECT listing_id, filled.rating,
    if(tools.rating IS NOT NULL, 'given', if(filled.rating IS NOT NULL, 'overall', 'none')) AS rating_source
FROM tools JOIN filled USING (listing_id)
