${feed},
updates AS (SELECT * FROM feed WHERE tool_name IS NOT NULL AND observed_at IS NOT NULL),
latest AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY observed_at DESC, update_id DESC) = 1
)
