WITH ${raw}, ${tools}, ${dominant}
SELECT listing_id, category, vertical, dominant_vertical FROM tools LEFT JOIN dominant USING (category)
