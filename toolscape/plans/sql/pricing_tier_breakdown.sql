WITH ${raw}, ${tools}, ${pricing_mart},
totals AS (
    SELECT pricing_tier, coalesce(sum(tool_count), 0)::BIGINT AS tool_count
    FROM pricing_tiers LEFT JOIN pricing_mart USING (pricing_tier) GROUP BY 1
)
SELECT *,
    round_even(tool_count / nullif(sum(tool_count) OVER (), 0) * 100, 0) AS share_pct,
    row_number() OVER (ORDER BY tool_count DESC, pricing_tier) AS sort_no
FROM totals
