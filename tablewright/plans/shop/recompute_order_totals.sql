-- Each order's total recomputed from its distinct lines, flagged when the stored one differs.
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT order_id, round(sum(quantity * unit_price), 2) AS line_total FROM l GROUP BY order_id)
SELECT o.order_id, o.total_amount AS old_total,
       CAST(coalesce(t.line_total, 0) AS DECIMAL(12,2)) AS new_total,
       o.total_amount IS NULL OR o.total_amount <> CAST(coalesce(t.line_total, 0) AS DECIMAL(12,2)) AS changed
FROM shop_orders o LEFT JOIN t USING (order_id)
