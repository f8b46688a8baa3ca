WITH given AS (
    SELECT o_orderkey, o_orderpriority, if(isfinite(o_totalprice), o_totalprice, NULL) AS total FROM orders
),
totals AS (
    SELECT o_orderkey, coalesce(
        total,
        if(o_orderpriority IS NULL, NULL, median(total) OVER (PARTITION BY o_orderpriority)),
        median(total) OVER (),
        0) AS order_total
    FROM given
)
SELECT o_orderkey, order_total,
    CASE WHEN list_unique(edges) < 4 THEN 'Mid' WHEN order_total <= edges[2] THEN 'Low'
         WHEN order_total > edges[3] THEN 'High' ELSE 'Mid' END AS total_tier
FROM (SELECT *, (SELECT quantile_cont(order_total, [0, 0.33, 0.67, 1]) FROM totals) AS edges FROM totals)
