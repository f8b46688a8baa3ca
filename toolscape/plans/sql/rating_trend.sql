WITH ${raw}, ${tools}, ${filled}
SELECT vertical, count(*) AS tool_count,
    if(count(DISTINCT features_count) > 1, regr_slope(rating, features_count), NULL) AS slope,
    if(count(DISTINCT features_count) > 1, regr_intercept(rating, features_count), NULL) AS intercept,
    if(count(DISTINCT features_count) > 1 AND count(DISTINCT rating) > 1, corr(rating, features_count) ** 2, NULL)
        AS r_squared
FROM filled WHERE vertical IS NOT NULL AND rating IS NOT NULL GROUP BY 1
