WITH ${raw}, ${tools},
rated AS (
    SELECT category, rating, count(*) OVER own AS peers, avg(rating) OVER own AS own_mean,
        avg(rating) OVER () AS overall
    FROM tools WHERE category IS NOT NULL AND rating BETWEEN 0 AND 5
    WINDOW own AS (PARTITION BY category)
),
variances AS (
    SELECT sum((rating - own_mean) ** 2) / nullif(count(*) - count(DISTINCT category), 0) AS inside,
        (sum((own_mean - overall) ** 2) - (count(DISTINCT category) - 1) * inside)
            / nullif(count(*) - avg(peers), 0) AS among
    FROM rated
)
SELECT category, peers AS rated_count, own_mean AS avg_rating,
    coalesce(peers / (peers + prior_rows), 0) AS credibility,
    credibility * own_mean + (1 - credibility) * overall AS credible_rating
FROM (
    SELECT DISTINCT ON (category) *, (SELECT inside / among FROM variances WHERE among > 1e-12) AS prior_rows
    FROM rated)
