dominant AS (
    SELECT category, vertical AS dominant_vertical,
        count(*) / sum(count(*)) OVER (PARTITION BY category) * 100 AS dominant_pct
    FROM tools
    WHERE category IS NOT NULL AND vertical IS NOT NULL
    GROUP BY category, vertical
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, vertical) = 1
)
