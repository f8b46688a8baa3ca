WITH ${raw}, ${tools}, ${dominant}
SELECT listing_id, tool_name, category, vertical, dominant_vertical, dominant_pct
FROM tools JOIN dominant USING (category)
WHERE vertical IS DISTINCT FROM dominant_vertical
