WITH ${raw}, ${tools}, ${pricing_mart}
SELECT vertical, pricing_tier, tool_count, share_pct FROM pricing_mart
