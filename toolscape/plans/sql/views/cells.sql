kinds AS (SELECT column_name, column_type FROM (DESCRIBE listings)),
cells AS (
    SELECT column_name, text,
        if(column_type IN ('DOUBLE', 'BIGINT'), try_cast(text AS DOUBLE), NULL) AS number,
        count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM (
        SELECT column_name, column_type, if(column_type = 'DOUBLE' AND shown = '-0.0', '0.0', shown) AS text
        FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM raw) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(*))))
        JOIN kinds USING (column_name))
)
