WITH messages AS (
    SELECT update_id, make_timestamp(epoch_us(received_at))::DATE AS received_day,
        (epoch_us(received_at) - epoch_us(observed_at)) / 3600e6 AS delay, count(*) AS copies
    FROM listing_updates GROUP BY ALL
)
SELECT received_day, count(*) AS update_count, sum(copies - 1)::BIGINT AS redelivered_count,
    count(*) - count(delay) AS undated_count, count(*) FILTER (delay > 48) AS too_late_count,
    median(delay) AS median_delay_hours, max(delay) AS max_delay_hours
FROM messages GROUP BY 1
