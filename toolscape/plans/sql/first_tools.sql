WITH ${raw}, ${tools}
SELECT *, row_number() OVER (ORDER BY listing_id) AS sort_no FROM tools QUALIFY sort_no <= 3
