WITH ${current_catalog},
was AS (WITH ${tools}, ${category_mart} SELECT * FROM category_mart),
now AS (WITH tools AS (SELECT * FROM current_catalog), ${category_mart} SELECT * FROM category_mart),
compared AS (
    SELECT category,
        CASE WHEN was.sort_no IS NULL THEN 'added' WHEN now.sort_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
        if(change = 'changed', concat_ws(',',
            if(was.tool_count <> now.tool_count, 'tool_count', NULL),
            if(was.free_plan_pct <> now.free_plan_pct, 'free_plan_pct', NULL),
            if(was.avg_rating IS DISTINCT FROM now.avg_rating, 'avg_rating', NULL),
            if(abs(was.median_starting_price - now.median_starting_price) > 1e-9 * abs(was.median_starting_price),
                'median_starting_price', NULL),
            if(abs(was.median_highest_price - now.median_highest_price) > 1e-9 * abs(was.median_highest_price),
                'median_highest_price', NULL),
            if(was.avg_features <> now.avg_features, 'avg_features', NULL),
            if(was.avg_plan_count <> now.avg_plan_count, 'avg_plan_count', NULL),
            if(was.freemium_pct <> now.freemium_pct, 'freemium_pct', NULL),
            if(was.dominant_vertical IS DISTINCT FROM now.dominant_vertical, 'dominant_vertical', NULL),
            if(was.sort_no <> now.sort_no, 'sort_no', NULL)), NULL) AS changed_columns,
        coalesce(now.tool_count, 0) - coalesce(was.tool_count, 0) AS tools_gained,
        was.sort_no - now.sort_no AS places_gained
    FROM was FULL JOIN now USING (category)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
