${null_tokens},
${headers},
bound AS (
    SELECT line_id, file_name, given_text, fields, names, missing,
        [if(list_contains(tokens, text), NULL, text)
         FOR text IN [fields[list_position(names, name)] FOR name IN required]] AS v
    FROM (SELECT *, (SELECT tokens FROM null_tokens) AS tokens FROM split_lines) JOIN headers USING (file_name)
    WHERE NOT is_header
),
judged AS (
    SELECT *, CASE
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) > len(names) THEN 'surplus_fields'
        WHEN lower(v[4]) NOT IN ('true', 'false') THEN 'bad_flag'
        WHEN list_bool_or([
                NOT (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(coalesce(try_cast(text AS DOUBLE), 'inf'))) AND text IS NOT NULL
                FOR text IN v[5:9]])
            OR abs(try_cast(v[7] AS DOUBLE)) >= 2 ** 63 OR abs(try_cast(v[9] AS DOUBLE)) >= 2 ** 63
            THEN 'bad_number'
        END AS reason
    FROM bound
),
delivered AS (
    SELECT line_id, file_name, v[1] AS tool_name, v[2] AS category, v[3] AS vertical,
        lower(v[4]) = 'true' AS free_plan,
        try_cast(v[5] AS DOUBLE) AS starting_price_usd,
        try_cast(v[6] AS DOUBLE) AS highest_plan_price_usd,
        try_cast(trunc(try_cast(v[7] AS DOUBLE)) AS BIGINT) AS plan_count,
        try_cast(v[8] AS DOUBLE) AS rating,
        try_cast(trunc(try_cast(v[9] AS DOUBLE)) AS BIGINT) AS features_count,
        v[10] AS website
    FROM judged
    WHERE file_name NOT IN (SELECT file_name FROM judged WHERE reason IS NOT NULL)
)
