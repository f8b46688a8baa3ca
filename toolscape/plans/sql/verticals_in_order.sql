WITH ${raw}, ${tools}
SELECT vertical, min(listing_id) AS first_seen, row_number() OVER (ORDER BY first_seen) AS sort_no
FROM tools WHERE vertical IS NOT NULL GROUP BY 1
