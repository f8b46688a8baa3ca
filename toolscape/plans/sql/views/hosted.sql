hosted AS (
    SELECT *, string_split_regex(
        regexp_replace(regexp_replace(trim(lower(website), ' '), '^https?://', ''), '^www\.', ''), '[/?#:]')[1] AS host
    FROM tools
)
